"""Live quote table kept current while quote-feed bars stream in.

Per symbol the stream keeps one running aggregate: the bar with the greatest
exchange-local date, and among that date's deliveries the latest fetch.  A
revision of the newest bar replaces its close; a late bar of an older date
loses to the newer date.  After each micro-batch the symbols it changed are
merged into the published quote table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import local_date
from ledgerspark.sources import versions

QUOTE_COLUMNS = ["symbol", "last_date", "close", "fetched_at"]


def latest_quotes(bars: DataFrame) -> DataFrame:
    """Running latest quote per symbol of a (streaming or static) bar feed."""
    rows = bars.where(F.col("symbol").isNotNull() & F.col("bar_time").isNotNull()).select(
        "symbol", local_date(F.col("bar_time"), F.col("exchange_zone")).alias("date"), "bar_time", "fetched_at",
        F.when(F.isnan("close"), F.lit(None).cast("double")).otherwise(F.col("close")).alias("close"))
    best = F.max_by(F.struct("date", "close", "fetched_at"), F.struct("date", "fetched_at", "bar_time"))
    return rows.groupBy("symbol").agg(best.alias("q")).select(
        "symbol", F.col("q.date").alias("last_date"), F.col("q.close").alias("close"),
        F.col("q.fetched_at").alias("fetched_at"))


def refresh_quotes(spark: SparkSession, bars_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the quote stream until drained; return the published quote table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A reliable checkpoint gives the batch's rows a plan of their own, so they can
        # appear twice below (anti join and union) without recomputing the state.
        changed = batch.select(*QUOTE_COLUMNS).checkpoint()
        version = f"{batch_id:020d}"
        previous = versions.latest_version(spark, out, before=version)
        if previous is not None:
            kept = versions.read_published(spark, out, "quotes", previous).join(changed, "symbol", "left_anti")
            merged = kept.select(*QUOTE_COLUMNS).unionByName(changed)
        else:
            merged = changed
        versions.publish(spark, out, {"quotes": merged}, version=version, replace=True)

    q = (latest_quotes(bars_stream).writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if versions.latest_version(spark, out) is None:
        return spark.createDataFrame([], "symbol string, last_date date, close double, fetched_at timestamp")
    return versions.read_published(spark, out, "quotes")
