"""Dashboards updated from changes against dashboards built anew."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import changes
from ledgerspark.operators import ledger as L
from ledgerspark.plans import categorizer_jobs, change_jobs, dashboard_jobs, ledger_reports, reference_sql
from ledgerspark.sources import versions
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_balances_match_reference_sql(spark, data_dir, data):
    root = os.path.join(data_dir, data)
    assert_same(dashboard_jobs.dashboard_update(spark, root), reference_sql("dashboard_update"), root)


def same_tables(got, want):
    for name, table in want.items():
        mine = got(name)
        assert sorted(mine.columns) == sorted(table.columns)
        assert rows_of([r.asDict() for r in mine.collect()], table.columns) == rows_of([r.asDict() for r in table.collect()], table.columns), name


def test_every_table_equals_a_full_rebuild(spark, sf001, tmp_path):
    out = str(tmp_path / "dashboard")
    ledger_reports.dashboard_refresh(spark, sf001, out)
    stored = versions.latest_version(spark, out)
    income, expenses = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("income", "expenses"))
    same_tables(lambda name: versions.read_published(spark, out, name), ledger_reports.dashboard_tables(income, expenses))

    for _ in range(2):  # running it again counts nothing twice
        dashboard_jobs.dashboard_update(spark, sf001, stored, out)
        income = change_jobs.income_edit_merge(spark, sf001)
        expenses = change_jobs.expense_edit_merge(spark, sf001)
        income = income.unionByName(change_jobs.income_ingest(spark, sf001).select(*income.columns))
        expenses = expenses.unionByName(categorizer_jobs.expense_ingest(spark, sf001).select(*expenses.columns))
        same_tables(lambda name: versions.read_published(spark, out, name), ledger_reports.dashboard_tables(income, expenses))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_edited_rows_are_found_once(spark, tmp_path):
    columns = "id int, owner string, amount int, category string"
    rows = [(1, "a", 10, "Food"), (2, None, 20, "Food"), (3, "b", None, None), (4, "b", 40, "Bills"), (4, "b", 41, "Bills"), (None, "b", 50, "Bills")]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/expenses")
    log = [(1, 1, 11, "Food"), (2, 1, None, None), (3, 2, 21, "Rent"), (4, 4, 42, "Food"), (5, 9, 90, "Food"), (6, None, 60, "Food")]
    spark.createDataFrame(log, "seq int, target_id int, amount int, category string").write.parquet(f"{tmp_path}/log")
    edits = changes.last_per_key(spark.read.parquet(f"{tmp_path}/log"), "target_id", ["amount", "category"])
    before, after = dashboard_jobs.edited_rows(spark.read.parquet(f"{tmp_path}/expenses"), edits, "target_id", ["amount", "category"])
    assert "FileScan" not in plan_of(before.unionByName(after))
    assert {tuple(r) for r in before.collect()} == {rows[0], rows[1], rows[3], rows[4]}
    assert sorted(after.collect(), key=lambda r: r.id) == [(1, "a", None, None), (2, None, 21, "Rent"), (4, "b", 42, "Food"), (4, "b", 42, "Food")]


def test_accepted_expenses_are_worked_out_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(categorizer_jobs, "saved_model", lambda *_: None)
    monkeypatch.setattr(categorizer_jobs.K, "predict_by_text", lambda _, rows: rows.withColumn("predicted", F.lit("Bills")))
    spark.createDataFrame([(1, "Food", "Lunch"), (2, None, "Power"), (3, None, None)], "seq int, category string, description string").write.parquet(f"{tmp_path}/accepted")
    rows = categorizer_jobs.categorized(spark, str(tmp_path), spark.read.parquet(f"{tmp_path}/accepted"))
    assert "FileScan" not in plan_of(rows)
    assert sorted(rows.collect()) == [(1, "Food", "Lunch"), (2, "Bills", "Power"), (3, "Bills", None)]


def test_a_category_without_rows_goes_and_missing_amounts_stay_missing(spark):
    totals = lambda rows: spark.createDataFrame(rows, "owner string, type string, category string, month_no int, amount int, amounts bigint, rows bigint") \
        .withColumn("amount", F.col("amount").cast("decimal(38,2)"))
    before = totals([("a", "Expense", "Food", 1, 100, 1, 1), ("a", "Expense", "Bills", 1, 5, 1, 2), ("a", "Expense", None, None, 7, 1, 1)])
    moved = L.updated_totals(before, totals([("a", "Expense", "Food", 2, 70, 1, 1)]), totals([("a", "Expense", "Food", 1, 100, 1, 1), ("a", "Expense", "Bills", 1, 5, 1, 1)]))
    assert {(r.category, r.month_no, r.amount, r.rows) for r in moved.collect()} == {("Food", 2, 70, 1), ("Bills", 1, None, 1), (None, None, 7, 1)}


def test_dashboard_tables_share_one_shuffle_of_the_totals(spark):
    totals = L.by_owner(spark.createDataFrame([("a", "Expense", "Food", 1, None, 0, 1), ("b", "Income", "Job", 2, None, 0, 1)], L.LEDGER_TOTALS)).persist()
    assert totals.count() == 2  # as in a publication, where the totals are written first
    for name, table in ledger_reports.dashboard_tables(*L.as_ledgers(totals)).items():
        assert "ENSURE_REQUIREMENTS" not in table._jdf.queryExecution().executedPlan().toString(), name
    totals.unpersist()


def test_month_grid_fills_gaps_and_keeps_categories_without_dates(spark):
    rows = [("a", "Food", "2023-03-05", 10), ("a", "Food", "2024-03-09", 5), ("a", "Food", "2024-12-01", None), ("a", "Food", None, 7), ("a", "Bills", None, 3), ("b", "Food", "2024-01-31", 2)]
    expenses = spark.createDataFrame(rows, "owner string, category string, day string, amount int").selectExpr("owner", "category", "date(day) AS date", "cast(amount AS decimal(18,2)) AS amount")
    grid = {(r.owner, r.category, r.month_no): (r.month_name[:3], int(r.expense)) for r in L.month_category_grid(expenses).collect()}
    names = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    spent = {("a", "Food", 3): 15, ("b", "Food", 1): 2}
    assert grid == {(*g, m): (names[m - 1], spent.get((*g, m), 0)) for g in (("a", "Food"), ("a", "Bills"), ("b", "Food")) for m in range(1, 13)}
