"""Review jobs: statements, overdrawn holders, faulty rows, double entries and unbooked purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import report_period
from ledgerspark.operators import review as R
from ledgerspark.plans.params import AS_OF, PRESET
from ledgerspark.session import work_root
from ledgerspark.sources import versions
from ledgerspark.sources.tables import load


def overdraft_periods(spark: SparkSession, root: str) -> DataFrame:
    return R.overdraft_periods(load(spark, root, "income"), load(spark, root, "expenses"))


def ledger_audit(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    tables = ("users", "expenses", "income", "sources", "goals", "stock_purchases")
    return R.ledger_audit(*[load(spark, root, name) for name in tables], as_of)


def double_entry_review(spark: SparkSession, root: str) -> DataFrame:
    return R.double_entries(load(spark, root, "expenses"))


def purchase_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return R.purchase_reconciliation(load(spark, root, "stock_purchases"), load(spark, root, "expenses"))


def account_statements(spark: SparkSession, root: str, preset: str = PRESET, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Write every holder's statement, its lines together and in order, and return the rows read back."""
    lines = R.account_statements(load(spark, root, "income"), load(spark, root, "expenses"), *report_period(preset, as_of))
    out = out or f"{work_root(spark)}/ledgerspark/statements/{versions.new_version()}"
    lines.repartitionByRange("owner", "line_no").sortWithinPartitions("owner", "line_no").write.parquet(out)
    return spark.read.parquet(out)
