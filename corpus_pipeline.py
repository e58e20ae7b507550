"""The corpus pipeline: from raw documents to token ids.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, root)``, works
on all rows that the step before it has kept, and returns a DataFrame; ``run``
writes every step's result as Parquet in the shared work folder and reads it
again for the next, so a failed step never repeats those before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import byte_bpe, decontaminate, language, secrets, simhash
from ledgerspark.session import work_root


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no recognisable language."""
    return language.with_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def redacted(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secrets.without_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts; digests beside the ids prove that they decode to them."""
    return byte_bpe.ids_with_digests(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontaminated),
    ("secrets", redacted),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
