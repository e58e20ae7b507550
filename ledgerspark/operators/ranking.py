"""Per-key row numbering that stays parallel when one key is huge.

``row_number().over(Window.partitionBy(key).orderBy(...))`` sends every row
of a key to one task.  One shared account can hold a large share of all
expenses, so the skew-safe form numbers rows in two steps:

1. range-partition the rows on ``(key, order)``; each partition then holds a
   contiguous slice of every key's ordering, and a hot key spans many
   partitions;
2. number rows inside each ``(key, partition)`` slice, count each slice, and
   add the sizes of the key's earlier slices.  Only the first key of a
   partition can have earlier slices, so these sums are at most one row per
   partition: they are broadcast, and the numbered rows stay where they are.

Running totals are found in the same way, with sums in place of counts.

The sliced rows are checkpointed to the session's checkpoint folder, which
also cuts the lineage for later stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import work_root


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], amounts: dict[str, Column],
                   inclusive: bool = True, partitions: int | None = None) -> DataFrame:
    """Add the sum of each of ``amounts`` over a group's rows so far, with or without the row itself.

    ``order`` must make rows unique within a group.
    """
    by_cols, order_cols = _cols(by), _cols(order)
    work_root(df.sparkSession)  # makes sure a reliable checkpoint folder is set
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The slice id comes from the range shuffle, whose bounds are sampled per
    # execution; a reliable checkpoint pins one set of slices for both uses.
    ranged = (df.repartitionByRange(n, *by_cols, *order_cols)
              .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True))
    inside = Window.partitionBy(*by_cols, F.col("_slice")).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = ranged.withColumns({f"_local_{name}": F.sum(amount).over(inside) for name, amount in amounts.items()})
    sizes = ranged.groupBy(*by_cols, "_slice").agg(*[F.sum(amount).alias(f"_size_{name}") for name, amount in amounts.items()])
    by_slice = Window.partitionBy(*by).orderBy("_slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    offs = sizes.select(*[F.col(c).alias(f"_k_{c}") for c in by], F.col("_slice").alias("_k_slice"), F.row_number().over(by_slice).alias("_k_nth"),
                        *[F.sum(f"_size_{name}").over(earlier).alias(f"_offset_{name}") for name in amounts]).where("_k_nth > 1").drop("_k_nth")
    # Null-safe equality on the key: a NULL key is a group of its own.
    keyed = local.join(F.broadcast(offs), [local[c].eqNullSafe(offs[f"_k_{c}"]) for c in by]
                       + [local["_slice"] == offs["_k_slice"]], "left")
    so_far = {name: F.coalesce(f"_local_{name}", F.lit(0)) + F.coalesce(f"_offset_{name}", F.lit(0)) for name in amounts}
    return keyed.withColumns(so_far).drop("_slice", "_k_slice", *[f"_k_{c}" for c in by],
                                          *[f"_{part}_{name}" for part in ("local", "offset") for name in amounts])


def row_numbers(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], name: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... per ``by`` group in ``order``.

    ``order`` must make rows unique within a group so numbering is
    deterministic.
    """
    numbered = running_totals(df, by, order, {name: F.lit(1)}, partitions=partitions)
    return numbered.withColumn(name, F.col(name).cast("bigint"))


def totals_before(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``by`` group that come earlier in ``order``."""
    return running_totals(df, by, order, {name: F.col(amount)}, inclusive=False)


def levels_below(df: DataFrame, value: str, levels: DataFrame, level: str, count: str, following: str) -> DataFrame:
    """Add how many ``levels`` are at most ``value`` (``count``) and the lowest one above it (``following``).

    A join on ``level <= value`` would form every pair.  Here both sides are
    sorted into one order, sliced by range, and each slice adds what lies in the
    slices before and after it (two figures a slice).  NULL levels and rows with
    a NULL value take no part.
    """
    work_root(df.sparkSession)
    row = F.struct(*df.columns)
    mixed = (levels.where(F.col(level).isNotNull()).select(F.col(level).alias("_value"), F.lit(0).alias("_side"), F.lit(None).cast(df.schema).alias("_row"))
             .unionByName(df.where(F.col(value).isNotNull()).select(F.col(value).alias("_value"), F.lit(1).alias("_side"), row.alias("_row"))))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Many rows can share a value: a hash of the row lets them span several slices.
    sliced = (mixed.repartitionByRange(n, "_value", "_side", F.xxhash64("_row")).withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    is_level = F.when(F.col("_side") == 0, F.col("_value"))
    order = Window.partitionBy("_slice").orderBy("_value", "_side")
    inside = sliced.withColumns({
        "_below": F.count(is_level).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_above": F.first(is_level, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))})
    slices = sliced.groupBy("_slice").agg(F.count(is_level).alias("_levels"), F.min(is_level).alias("_lowest"))
    by_slice = Window.orderBy("_slice")
    around = slices.select(
        "_slice", F.coalesce(F.sum("_levels").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.min("_lowest").over(by_slice.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    return inside.where("_side = 1").join(around, "_slice").select(
        "_row.*", (F.col("_below") + F.col("_earlier")).cast("bigint").alias(count), F.coalesce("_above", "_later").alias(following))
