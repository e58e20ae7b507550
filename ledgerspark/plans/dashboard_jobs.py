"""Dashboards brought up to date from submissions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import changes as C
from ledgerspark.operators import ledger as L
from ledgerspark.plans.categorizer_jobs import accepted_expenses
from ledgerspark.plans.change_jobs import accepted_income, last_expense_edits, last_income_edits
from ledgerspark.plans.ledger_reports import dashboard_refresh, publish_dashboard
from ledgerspark.session import work_root
from ledgerspark.sources import versions
from ledgerspark.sources.tables import load


def edited_rows(table: DataFrame, edits: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` that ``edits`` change, before and after.

    The edits and the few rows that they change are kept, so that the log is
    read once and ``table`` is joined once for both results.
    """
    work_root(table.sparkSession)  # makes sure a reliable checkpoint folder is set
    edits = edits.checkpoint()
    before = table.join(edits.select(F.col(key).alias("id")), "id", "left_semi").select(*table.columns).checkpoint()
    return before, C.patch(before, edits, key, {c: c for c in columns})


def changed_totals(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Ledger totals of the rows that the logged submissions add, and of those that they replace."""
    expenses, income = load(spark, root, "expenses"), load(spark, root, "income")
    expenses, income = expenses.drop("description"), income.drop("description")  # totals don't need these long texts
    old_expenses, new_expenses = edited_rows(expenses, last_expense_edits(spark, root)[1], "target_id", C.EXPENSE_FIELDS)
    old_income, new_income = edited_rows(income, last_income_edits(spark, root), "income_id", C.INCOME_FIELDS)
    added_expenses = accepted_expenses(spark, root)[1].withColumn("id", F.lit(None).cast("bigint"))
    added_income = accepted_income(spark, root)[1].withColumn("id", F.lit(None).cast("bigint"))
    added = L.ledger_totals(new_income.unionByName(added_income.select(*income.columns)),
                            new_expenses.unionByName(added_expenses.select(*expenses.columns)))
    return added, L.ledger_totals(old_income, old_expenses)


def dashboard_update(spark: SparkSession, root: str, stored: str | None = None, out: str | None = None) -> DataFrame:
    """Publish all dashboard tables as they are after the logged additions and edits.

    ``stored`` is the version of the dashboard of the stored ledgers; without
    it, that dashboard is built first.  Its totals are updated by what the
    submissions change, so the unchanged rows are not added up again, and as the
    update always starts from the stored ledgers' dashboard, running it again
    counts nothing twice.  Returns the new balances and their ``change``; a new
    owner's balance was 0.
    """
    out = out or f"{work_root(spark)}/ledgerspark/dashboard"
    if stored is None:
        dashboard_refresh(spark, root, out)
        stored = versions.latest_version(spark, out)
    added, removed = changed_totals(spark, root)
    totals = L.updated_totals(versions.read_published(spark, out, "totals", stored), added, removed)
    version = publish_dashboard(spark, out, totals)
    before = versions.read_published(spark, out, "balances", stored).select("owner", F.col("remaining").alias("_before"))
    balances = versions.read_published(spark, out, "balances", version).join(before, "owner", "left")
    change = (F.col("remaining") - F.coalesce("_before", L.zero())).cast(L.SUM_TYPE)
    return balances.select("owner", "total_income", "total_expense", "remaining", change.alias("change"))
