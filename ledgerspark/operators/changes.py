"""Table changes as batch merges: each returns the table's next state.

Two patterns cover every change:

* **append** - accepted submissions get new ids ``max(id) + seq``: unique,
  above every stored id and increasing with ``seq``, computed row by row
  with no global sort (gaps are harmless; serials renumber).
* **patch** - the last change per key (largest ``seq``) replaces columns of
  the matching row; unknown keys change nothing.  A match flag, not
  ``coalesce``, decides, so NULL can be written.  The change side is reduced
  to one row per key before the join and hashed there, so the far larger
  stored table is shuffled once and never sorted or spilled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: What an edit of an expense or income row replaces.
EXPENSE_FIELDS = ["amount", "date", "category", "description"]
INCOME_FIELDS = ["amount", "source", "date", "description"]


def next_ids(table: DataFrame, id_col: str = "id") -> Column:
    """Scalar subquery: the largest stored id, 0 for an empty table."""
    return table.select(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()


def with_new_ids(accepted: DataFrame, table: DataFrame, id_col: str = "id") -> DataFrame:
    """Adds ``id_col`` = max stored id + seq."""
    return accepted.withColumn(id_col, (next_ids(table, id_col) + F.col("seq")).cast("bigint"))


def append(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table with ``rows`` (already carrying ids) appended."""
    return table.unionByName(rows.select(*table.columns))


def last_per_key(changes: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """One row per ``key``: the values of the change with the largest seq."""
    return (changes.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), "seq").alias("_c")))


def patch(table: DataFrame, changes: DataFrame, key: str, columns: dict[str, str],
          table_key: str = "id", extra: dict[str, Column] | None = None) -> DataFrame:
    """Replace ``columns`` (table column -> change column) where keys match.

    ``changes`` must already hold one row per key with a ``_c`` struct (see
    ``last_per_key``).  ``extra`` sets further columns on matched rows.
    """
    ch = changes.withColumnRenamed(key, "_key").withColumn("_hit", F.lit(True)).hint("shuffle_hash")
    j = table.join(ch, table[table_key] == ch["_key"], "left")
    hit = F.col("_hit").isNotNull()
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(hit, F.col(f"_c.{columns[c]}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c))
        elif extra and c in extra:
            out.append(F.when(hit, extra[c]).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)
