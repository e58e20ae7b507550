"""Financial-health metrics over a report period.

All take the period's rows of both ledgers.  ``I`` is an owner's income total
and ``X`` their expense total in the period.  Tier thresholds are decided on
exact decimals by cross-multiplying, never on rounded doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.ledger import SUM_TYPE, balances, in_period, stacked, total


def period_totals(income: DataFrame, expenses: DataFrame, start, end) -> DataFrame:
    """``owner, I, X`` for every owner with a row dated in the period."""
    return (balances(income, expenses, start, end)
            .select("owner", F.col("total_income").alias("I"), F.col("total_expense").alias("X")))


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def savings_rate(totals: DataFrame) -> DataFrame:
    """Adds ``savings_rate`` = (I - X) / I * 100 (0 unless I > 0) and its tier."""
    i, x = F.col("I"), F.col("X")
    rate = F.when(i > 0, _ratio(i - x, i) * 100).otherwise(F.lit(0.0))
    # rate >= 20  <=>  5 (I - X) >= I ;  rate >= 10  <=>  10 (I - X) >= I
    tier = (F.when((i > 0) & ((i - x) * 5 >= i), "excellent")
            .when((i > 0) & ((i - x) * 10 >= i), "good").otherwise("review"))
    return totals.withColumn("savings_rate", rate).withColumn("tier", tier)


def health_summary(income: DataFrame, expenses: DataFrame, start, end) -> DataFrame:
    """Income, spending, net balance, savings rate and tier per owner."""
    rated = savings_rate(period_totals(income, expenses, start, end))
    return rated.select("owner", F.lit(start).cast("date").alias("start"), F.lit(end).cast("date").alias("end"),
                        F.col("I").alias("total_income"), F.col("X").alias("total_expense"),
                        (F.col("I") - F.col("X")).cast(SUM_TYPE).alias("net_balance"),
                        "savings_rate", "tier")


def expense_ratio(totals: DataFrame) -> DataFrame:
    """Adds ``has_income``, ``ratio`` = X / I (0 unless I > 0) and its tier."""
    i, x = F.col("I"), F.col("X")
    ratio = F.when(i > 0, _ratio(x, i)).otherwise(F.lit(0.0))
    # ratio <= 0.5  <=>  2 X <= I ;  ratio <= 0.7  <=>  10 X <= 7 I
    tier = (F.when((i <= 0) | (x * 2 <= i), "excellent")
            .when(x * 10 <= i * 7, "good").otherwise("high"))
    return totals.withColumn("has_income", i > 0).withColumn("ratio", ratio).withColumn("tier", tier)


def monthly_averages(totals: DataFrame, start, end) -> DataFrame:
    """Income, spending and savings scaled to a 30-day month."""
    days = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")) + 1
    mi = F.col("I").cast("double") * 30 / days
    mx = F.col("X").cast("double") * 30 / days
    return totals.select("owner", days.cast("int").alias("days"), mi.alias("monthly_income"),
                         mx.alias("monthly_expense"), (mi - mx).alias("monthly_savings"))


def category_shares(income: DataFrame, expenses: DataFrame, start, end) -> DataFrame:
    """Amount and percentage of its side's total per owner, type and category.

    The side totals include rows whose source or category is NULL; those
    rows form no group of their own.  Grouping is done once on the full key
    (NULL key included); the side total is then a window over the already
    aggregated rows, which are few per owner.
    """
    rows = in_period(stacked(income, expenses).where(F.col("owner").isNotNull()), start, end)
    groups = rows.groupBy("owner", "type", "category").agg(
        total(F.coalesce("income", "expense")).alias("amount"))
    side = F.sum("amount").over(Window.partitionBy("owner", "type"))
    return (groups.withColumn("_side", side)
            .where(F.col("category").isNotNull())
            .select("owner", "type", "category", "amount",
                    (_ratio(F.col("amount"), F.col("_side")) * 100).alias("pct")))


def top_categories(income: DataFrame, expenses: DataFrame, start, end) -> DataFrame:
    """Largest income source and expense category per owner in the period.

    Ties go to the name first in binary order.  A side without groups gives
    top 'N/A' with NULL amount and share.
    """
    shares = category_shares(income, expenses, start, end)
    best = shares.groupBy("owner", "type").agg(
        F.min_by(F.struct("category", "amount", "pct"),
                 F.struct(F.col("amount").isNull().alias("nul"), (-F.col("amount")).alias("neg"),
                          F.col("category"))).alias("b"))
    owners = period_totals(income, expenses, start, end).select("owner")
    sides = owners.select("owner", F.explode(F.array(F.lit("Income"), F.lit("Expense"))).alias("type"))
    j = sides.join(best, ["owner", "type"], "left")
    return j.select("owner", "type", F.coalesce(F.col("b.category"), F.lit("N/A")).alias("top"),
                    F.col("b.amount").alias("amount"), F.col("b.pct").alias("pct"))
