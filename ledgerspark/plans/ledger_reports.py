"""Ledger report jobs: dashboard tables, month and category totals, listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import ledger as L
from ledgerspark.plans.params import AS_OF
from ledgerspark.session import work_root
from ledgerspark.sources import versions
from ledgerspark.sources.tables import load


def _ledgers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, root, "income"), load(spark, root, "expenses")


def dashboard_tables(income: DataFrame, expenses: DataFrame) -> dict[str, DataFrame]:
    """The five dashboard tables of every holder."""
    return {
        "balances": L.balances(income, expenses),
        "month_name_totals": L.month_name_totals(income, expenses),
        "income_by_source": L.income_by_source(income),
        "expense_by_category": L.expense_by_category(expenses),
        "month_category_grid": L.month_category_grid(expenses),
    }


def publish_dashboard(spark: SparkSession, out: str, totals: DataFrame) -> str:
    """Publish the five dashboard tables, and the ``totals`` that they are made of, as one version.

    Readers of ``out`` switch to the new tables only after all of them are written.
    The totals are shuffled once, by owner, and kept while the tables are
    written, so that none of these needs a shuffle of its own.
    """
    version = versions.new_version()
    totals = L.by_owner(totals).persist()
    try:
        totals.write.parquet(f"{out}/v={version}/totals")
        return versions.publish(spark, out, dashboard_tables(*L.as_ledgers(totals)), version)
    finally:
        totals.unpersist()


def dashboard_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild all dashboards from the stored ledgers and return the published balances."""
    out = out or f"{work_root(spark)}/ledgerspark/dashboard"
    version = publish_dashboard(spark, out, L.ledger_totals(*_ledgers(spark, root)))
    return versions.read_published(spark, out, "balances", version)


def owner_balance(spark: SparkSession, root: str) -> DataFrame:
    return L.balances(*_ledgers(spark, root))


def month_name_totals(spark: SparkSession, root: str) -> DataFrame:
    return L.month_name_totals(*_ledgers(spark, root))


def income_by_source(spark: SparkSession, root: str) -> DataFrame:
    return L.income_by_source(load(spark, root, "income"))


def expense_by_category(spark: SparkSession, root: str) -> DataFrame:
    return L.expense_by_category(load(spark, root, "expenses"))


def month_category_grid(spark: SparkSession, root: str) -> DataFrame:
    return L.month_category_grid(load(spark, root, "expenses"))


def daily_expenses(spark: SparkSession, root: str) -> DataFrame:
    return L.daily_expenses(load(spark, root, "expenses"))


def monthly_expenses(spark: SparkSession, root: str) -> DataFrame:
    return L.monthly_expenses(load(spark, root, "expenses"))


def month_breakdown(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    return L.month_breakdown(*_ledgers(spark, root), period=period)


def month_balance(spark: SparkSession, root: str, period: str | None = None) -> DataFrame:
    return L.month_balance(*_ledgers(spark, root), period=period)


def active_periods(spark: SparkSession, root: str) -> DataFrame:
    return L.active_periods(*_ledgers(spark, root))


def income_by_grain(spark: SparkSession, root: str) -> DataFrame:
    return L.income_by_grain(load(spark, root, "income"))


def ledger_serials(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_serials(load(spark, root, "expenses"), load(spark, root, "income"),
                            load(spark, root, "goals"))


def expense_history(spark: SparkSession, root: str, order: str = "newest") -> DataFrame:
    return L.expense_history(load(spark, root, "expenses"), order)


def income_history(spark: SparkSession, root: str) -> DataFrame:
    return L.income_history(load(spark, root, "income"))


def goal_funding_gap(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return L.goal_funding_gap(load(spark, root, "goals"), *_ledgers(spark, root), as_of)


def category_month_trend(spark: SparkSession, root: str) -> DataFrame:
    return L.category_month_trend(load(spark, root, "expenses"))


def wide_ledger(spark: SparkSession, root: str) -> DataFrame:
    return L.wide_ledger(*_ledgers(spark, root))


def ledger_timeline(spark: SparkSession, root: str, start="2024-01-01", end=AS_OF) -> DataFrame:
    return L.timeline(*_ledgers(spark, root), start, end)


def ledger_month_keys(spark: SparkSession, root: str) -> DataFrame:
    return L.ledger_month_keys(*_ledgers(spark, root))


def month_bounds(spark: SparkSession, root: str) -> DataFrame:
    return L.month_bounds(*_ledgers(spark, root))


def income_gate(spark: SparkSession, root: str) -> DataFrame:
    return L.income_gate(load(spark, root, "expense_entries"), load(spark, root, "income"))


def email_lookup(spark: SparkSession, root: str) -> DataFrame:
    return L.email_lookup(load(spark, root, "form_posts"), load(spark, root, "users"))


def expense_labels(spark: SparkSession, root: str) -> DataFrame:
    return L.expense_labels(load(spark, root, "expenses"))


def goal_progress(spark: SparkSession, root: str) -> DataFrame:
    return L.goal_progress(load(spark, root, "goals"))


def source_listing(spark: SparkSession, root: str, owners: list[str] | None = None) -> DataFrame:
    return L.source_listing(load(spark, root, "sources"), owners)


def purchase_listing(spark: SparkSession, root: str, owners: list[str] | None = None) -> DataFrame:
    return L.purchase_listing(load(spark, root, "stock_purchases"), owners)
