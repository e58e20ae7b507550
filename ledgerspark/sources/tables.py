"""Reading and creating the stored finance tables.

A data set is a folder holding one Parquet file (or folder) per table,
``<root>/<name>.parquet``.  Every read declares the table's schema, so a
missing or extra column in a file never changes a job's types.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.sources.schemas import CATEGORY_LABELS, COMPANIES, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV file with a header, its columns bound by name in any order and case; columns it lacks are NULL.

    Names may be written with other signs between their words, as in 'Company Name'.
    """
    raw = spark.read.option("header", "true").option("quote", '"').option("escape", '"').option("multiLine", "true").csv(path)
    plain = lambda name: re.sub(r"[^a-z0-9]", "", name.lower())
    found = {plain(c): c for c in reversed(raw.columns)}
    if not found.keys() & {plain(f.name) for f in schema}:
        raise ValueError(f"{path} has none of the columns {', '.join(schema.names)} in its header")
    return raw.select(*[(F.col(f"`{found[plain(f.name)]}`") if plain(f.name) in found else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored table at ``path`` with its declared schema."""
    schema = TABLES[name]
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.names)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the data set in folder ``root``."""
    return load_table(spark, name, table_path(root, name))


def create_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Create each named table as an empty typed Parquet table if it is absent.

    Existing tables are left untouched (``mode('ignore')``).  Returns the
    names handled.
    """
    done = []
    for name in names or list(TABLES):
        spark.createDataFrame([], TABLES[name]).write.mode("ignore").parquet(table_path(root, name))
        done.append(name)
    return done


def load_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table, creating it empty first when it does not exist yet."""
    create_tables(spark, root, [name])
    return load(spark, root, name)


def _numbered(rows: DataFrame, column: str) -> DataFrame:
    """Number the rows of a CSV list from 0 in ``column``, in the order of the file, unless the file does so itself.

    Spark reads such a file as one part (its values may span lines), so its rows count up from 0.
    """
    if not rows.where(F.col(column).isNotNull()).isEmpty():
        return rows
    return rows.withColumn(column, F.monotonically_increasing_id())


def read_category_labels(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Labelled expense descriptions, untrimmed.

    CSV files need a header with ``description`` and ``category``.  Without an
    ``id`` column the rows are numbered, so repeated rows have ids of their own.
    """
    if fmt == "csv":
        return _numbered(read_csv(spark, path, CATEGORY_LABELS), "id")
    return spark.read.schema(CATEGORY_LABELS).format(fmt).load(path).select("id", "description", "category")


def read_companies(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The company list with its file order in ``position``, which a CSV file need not have."""
    if fmt == "csv":
        return _numbered(read_csv(spark, path, COMPANIES), "position")
    return spark.read.schema(COMPANIES).format(fmt).load(path).select("position", "symbol", "company_name")
