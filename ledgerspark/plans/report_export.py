"""Report export job: every holder's period report, written as section rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import report_period
from ledgerspark.operators import forecast as FC
from ledgerspark.operators import health as H
from ledgerspark.operators import ledger as L
from ledgerspark.operators.report import build_reports, outlook_rows
from ledgerspark.plans.forecast_jobs import ledger_forecasts
from ledgerspark.plans.params import AS_OF, PRESET
from ledgerspark.session import work_root
from ledgerspark.sources import versions
from ledgerspark.sources.tables import load


def reports(income: DataFrame, expenses: DataFrame, start, end, horizon: int = 30) -> DataFrame:
    """Report rows of every owner with a ledger row dated in the period.

    The outlook needs at least 5 rows on each side, with or without amounts,
    and two amounts to forecast from.
    """
    work_root(income.sparkSession)
    # The ledgers are summed once; every section but the outlook is made of these few rows.
    period_sums = L.ledger_totals(L.in_period(income, start, end), L.in_period(expenses, start, end)).checkpoint()
    ledgers = [side.withColumn("date", F.lit(start).cast("date")) for side in L.as_ledgers(period_sums)]
    summary = H.health_summary(*ledgers, start, end)
    shares = H.category_shares(*ledgers, start, end)
    top = H.top_categories(*ledgers, start, end)
    totals = H.period_totals(*ledgers, start, end)
    averages = H.monthly_averages(totals, start, end).drop("days")
    ratio = H.expense_ratio(totals)
    # The forecast feeds several branches; a reliable checkpoint fits it once.
    fitted = ledger_forecasts(income, expenses, start, end, horizon, missing_count=True).checkpoint()
    fc_summary = FC.forecast_summary(fitted, ["owner", "type"])
    outlook = outlook_rows(fc_summary, FC.forecast_advice(fc_summary))
    return build_reports(summary, shares, top, averages, ratio, outlook)


def write_reports(report_rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write the reports clustered by owner: each owner's sections lie together, in order."""
    (report_rows.repartition("owner").sortWithinPartitions("owner", "section_no")
     .write.mode("error").format(fmt).save(path))


def period_report_export(spark: SparkSession, root: str, preset: str = PRESET, as_of=AS_OF,
                         out: str | None = None) -> DataFrame:
    """Write every holder's report for the period and return the rows read back."""
    start, end = report_period(preset, as_of)
    rows = reports(load(spark, root, "income"), load(spark, root, "expenses"), start, end)
    out = out or f"{work_root(spark)}/ledgerspark/reports/{versions.new_version()}"
    write_reports(rows, out)
    return spark.read.parquet(out).select("owner", F.col("section_no").cast("int"), "section", "text")
