"""Report-period jobs: balance, savings rate, expense ratio, shares, averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.dates import report_period
from ledgerspark.operators import health as H
from ledgerspark.operators.ledger import SUM_TYPE
from ledgerspark.plans.params import AS_OF, PRESET
from ledgerspark.sources.tables import load


def _inputs(spark, root, preset, as_of, start, end):
    s, e = report_period(preset, as_of, start, end)
    return load(spark, root, "income"), load(spark, root, "expenses"), s, e


def period_health_summary(spark: SparkSession, root: str, preset: str | None = PRESET, as_of=AS_OF,
                          start=None, end=None) -> DataFrame:
    """Income, spending, net balance, savings rate and tier per holder."""
    income, expenses, s, e = _inputs(spark, root, preset, as_of, start, end)
    return H.health_summary(income, expenses, s, e)


def period_balance(spark: SparkSession, root: str, preset: str | None = PRESET, as_of=AS_OF,
                   start=None, end=None) -> DataFrame:
    income, expenses, s, e = _inputs(spark, root, preset, as_of, start, end)
    t = H.period_totals(income, expenses, s, e)
    return t.select("owner", F.col("I").alias("income"), F.col("X").alias("expense"),
                    (F.col("I") - F.col("X")).cast(SUM_TYPE).alias("net"))


def savings_rate_tiers(spark: SparkSession, root: str, preset: str | None = PRESET, as_of=AS_OF,
                       start=None, end=None) -> DataFrame:
    income, expenses, s, e = _inputs(spark, root, preset, as_of, start, end)
    return H.savings_rate(H.period_totals(income, expenses, s, e)).select("owner", "savings_rate", "tier")


def expense_ratio_tiers(spark: SparkSession, root: str, preset: str | None = PRESET, as_of=AS_OF,
                        start=None, end=None) -> DataFrame:
    income, expenses, s, e = _inputs(spark, root, preset, as_of, start, end)
    return H.expense_ratio(H.period_totals(income, expenses, s, e)).select("owner", "has_income", "ratio", "tier")


def monthly_averages(spark: SparkSession, root: str, preset: str | None = PRESET, as_of=AS_OF,
                     start=None, end=None) -> DataFrame:
    income, expenses, s, e = _inputs(spark, root, preset, as_of, start, end)
    return H.monthly_averages(H.period_totals(income, expenses, s, e), s, e)


def category_shares(spark: SparkSession, root: str, preset: str | None = PRESET, as_of=AS_OF,
                    start=None, end=None) -> DataFrame:
    income, expenses, s, e = _inputs(spark, root, preset, as_of, start, end)
    return H.category_shares(income, expenses, s, e)


def top_categories(spark: SparkSession, root: str, preset: str | None = PRESET, as_of=AS_OF,
                   start=None, end=None) -> DataFrame:
    income, expenses, s, e = _inputs(spark, root, preset, as_of, start, end)
    return H.top_categories(income, expenses, s, e)
