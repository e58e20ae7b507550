"""Reading a stored table as a stream, and idempotent per-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources.schemas import TABLES


def read_stream(spark: SparkSession, name: str, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` at ``path`` (a file or a folder).

    The path is given as a one-file glob under its parent folder, which lets
    a single Parquet file feed a file stream as well as a folder of files.
    """
    path = path.rstrip("/")
    parent = path.rsplit("/", 1)[0]
    reader = spark.readStream.schema(TABLES[name]).option("basePath", parent)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows so that a replayed batch replaces itself."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
