"""Versioned table publishing on plain Parquet.

Parquet has no UPDATE or MERGE, so a job that changes tables writes each new
table state into a fresh version folder and only then appends the version's
name to a small ``_published`` log.  Readers take the newest published
version, so a reader never sees half of a multi-table change, and an input is
never overwritten by its own next state.

Appends do not rewrite a table: the new rows are written as one more part,
and the version's log entry lists the table's parts (for example the stored
table plus the appended rows).  Reading a table of that version reads all of
its parts.

Layout::

    <root>/v=<version>/<table>/part-*.parquet
    <root>/_published/part-*.json      one row per published version
    <root>/_quarantine/<table>/...     rejected input rows with their reason
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"{time.time_ns():020d}"


LOG_SCHEMA = "version string, tables string, parts map<string, array<string>>"


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            version: str | None = None, replace: bool = False,
            appends: dict[str, tuple[list[str], DataFrame]] | None = None) -> str:
    """Write every table of ``tables`` under one new version, then publish it.

    ``appends`` maps a table name to (paths of its current parts, new rows):
    only the new rows are written, and the version lists the table as those
    parts plus the new one.  ``replace=True`` lets a replayed step (e.g. a
    stream's micro-batch after a restart) rewrite its own version.
    """
    version = version or new_version()
    mode = "overwrite" if replace else "error"
    for name, df in tables.items():
        df.write.mode(mode).parquet(f"{root}/v={version}/{name}")
    parts: dict[str, list[str]] = {}
    for name, (base, rows) in (appends or {}).items():
        rows.write.mode(mode).parquet(f"{root}/v={version}/{name}")
        parts[name] = list(base) + [f"{root}/v={version}/{name}"]
    return announce(spark, root, version, sorted(set(tables) | set(parts)), parts)


def announce(spark: SparkSession, root: str, version: str, names: list[str], parts: dict[str, list[str]]) -> str:
    """Let readers see ``version``: its tables' names, and the folders of those that have several parts."""
    marker = spark.createDataFrame([(version, ",".join(names), parts)], LOG_SCHEMA)
    marker.coalesce(1).write.mode("append").json(f"{root}/_published")
    return version


def read_if_there(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The data at ``path``, or None if nothing was ever written there; other errors stay errors."""
    try:
        return reader.load(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, root: str, before: str | None = None,
                   table: str | None = None) -> str | None:
    """Name of the newest published version under ``root``, or None.

    ``before`` keeps only older versions; ``table`` only versions that wrote
    that table (a version need not rewrite tables it did not change).
    """
    log = read_if_there(spark.read.schema(LOG_SCHEMA).format("json"), f"{root}/_published")
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("version") < F.lit(before))
    if table is not None:
        log = log.where(F.array_contains(F.split("tables", ","), table))
    row = log.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_published(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """Read table ``name`` as of ``version`` (default: the newest published)."""
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    log = read_if_there(spark.read.schema(LOG_SCHEMA).format("json"), f"{root}/_published")
    entry = log and log.where(F.col("version") == version).select(F.col("parts")[name].alias("p")).first()
    paths = entry["p"] if entry and entry["p"] else [f"{root}/v={version}/{name}"]
    from ledgerspark.sources.schemas import TABLES
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    # A part can have folders of its own (one per batch of a stream), which name no columns.
    return reader.option("recursiveFileLookup", len(paths) > 1).parquet(*paths)


def quarantine(df: DataFrame, root: str, name: str, version: str) -> None:
    """Keep rejected rows, with their ``reject_reason``, beside the version."""
    df.write.mode("append").parquet(f"{root}/_quarantine/{name}/v={version}")
