"""Streaming expense ingest and daily spending-cap alerts over the entry log.

Both read ``expense_entries`` as a file stream and keep their progress and
state in a checkpoint folder, so a stopped job resumes where it left off.
Redelivered submissions are dropped by a streaming ``dropDuplicates`` on
``seq`` whose state lives in that checkpoint.  No watermark is set: late and
back-dated entries still count.  Sinks write one folder per micro-batch and
replace it when a batch is replayed, so output is exactly once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import categorize as K
from ledgerspark.operators import validate as V
from ledgerspark.sources import versions
from ledgerspark.sources.versions import read_if_there
from ledgerspark.streaming.sources import write_batch

ACCEPTED = ["seq", "id", "owner", "amount", "date", "category", "description"]


def ingest_expenses(spark: SparkSession, entries: DataFrame, income: DataFrame, stored: DataFrame,
                    model: PipelineModel, stored_path: str, out: str, checkpoint: str, limit="1000.00") -> DataFrame:
    """Run the ingest stream until the source is drained; return all accepted rows.

    Accepted rows get ``id`` = largest stored id + seq and the predicted
    category when the entry has none.  Every micro-batch appends them to
    ``out/accepted``, which ``out`` publishes as a part of ``expenses`` beside
    the stored table at ``stored_path``; rejects go to ``out/_quarantine``.
    """
    base_id = stored.select(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    adds = entries.where(F.col("action") == "add").dropDuplicates(["seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = V.expense_adds(batch, income, limit, dedupe=False).persist()
        ok = checked.where(F.col("reject_reason").isNull())
        given = ok.where(F.col("category").isNotNull())
        guessed = K.predict_by_text(model, ok.where(F.col("category").isNull())).withColumn("category", F.col("predicted"))
        rows = given.unionByName(guessed.select(*given.columns)).withColumn(
            "id", (F.lit(base_id) + F.col("seq")).cast("bigint"))
        write_batch(rows.select(*ACCEPTED), f"{out}/accepted", batch_id)
        if versions.latest_version(spark, out) is None:
            versions.announce(spark, out, versions.new_version(), ["expenses"], {"expenses": [stored_path, f"{out}/accepted"]})
        write_batch(checked.where(F.col("reject_reason").isNotNull()), f"{out}/_quarantine", batch_id)
        checked.unpersist()

    q = (adds.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return accepted_rows(spark, out)


def accepted_rows(spark: SparkSession, out: str) -> DataFrame:
    from ledgerspark.sources.schemas import EXPENSES
    schema = "seq bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXPENSES.fields)
    rows = read_if_there(spark.read.schema(schema).format("parquet"), f"{out}/accepted")
    return (spark.createDataFrame([], schema) if rows is None else rows).select(*ACCEPTED)


def cap_alerts(spark: SparkSession, entries: DataFrame, income: DataFrame, out: str, checkpoint: str,
               cap="1000.00", limit="1000.00") -> DataFrame:
    """Run the alert stream until drained; return the final alerts.

    Counted entries are adds accepted by the expense rules.  A running sum
    per (owner, expense date) is kept in streaming state; each micro-batch
    emits the (owner, date) totals it changed that exceed ``cap``.
    """
    cap_col = F.lit(cap).cast("decimal(18,2)")
    adds = entries.where(F.col("action") == "add").dropDuplicates(["seq"])
    counted = V.expense_adds(adds, income, limit, dedupe=False).where(F.col("reject_reason").isNull())
    totals = counted.groupBy("owner", "date").agg(F.sum("amount").cast("decimal(38,2)").alias("total"),
                                                  F.count(F.lit(1)).alias("entries"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.where(F.col("total") > cap_col).withColumn("cap", cap_col)
        write_batch(alerts, f"{out}/alerts", batch_id)

    q = (totals.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return final_alerts(spark, out)


def final_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Latest emitted total per (owner, date): totals only grow, so it is final."""
    schema = "owner string, date date, total decimal(38,2), entries bigint, cap decimal(18,2), batch_id bigint"
    emitted = read_if_there(spark.read.schema(schema).format("parquet"), f"{out}/alerts")
    emitted = spark.createDataFrame([], schema) if emitted is None else emitted
    latest = emitted.groupBy("owner", "date").agg(
        F.max_by(F.struct("total", "entries", "cap"), "batch_id").alias("a"))
    return latest.select("owner", "date", "a.total", "a.entries", "a.cap")
