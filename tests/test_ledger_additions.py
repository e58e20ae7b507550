"""Income history, goal gaps and category trends on worked examples, and numbering with a dominant holder."""

import datetime as dt
from decimal import Decimal

from ledgerspark.functions.text import grouped_money, short_float_text
from ledgerspark.operators import ledger as L
from ledgerspark.operators.ranking import row_numbers, totals_before
from ledgerspark.operators.renames import components, profile_updates
from ledgerspark.sources.schemas import EXPENSES, FORM_POSTS, GOALS, INCOME, USERS
from pyspark.sql import Window
from pyspark.sql import functions as F

DAY = dt.date(2024, 6, 1)


def test_goal_gap(spark):
    goals = spark.createDataFrame([(1, "a", Decimal(10000), Decimal(4000), "trip"), (2, "a", Decimal(5), None, "x"),
                                   (3, "b", Decimal(5), Decimal(9), "y"), (4, "b", Decimal(9), Decimal(5), "z")], GOALS)
    income = spark.createDataFrame([(1, "a", Decimal(36600), "Job", DAY, ""), (2, "a", Decimal(9), "Job", dt.date(2023, 12, 31), "")], INCOME)
    expenses = spark.createDataFrame([(1, "a", Decimal(24400), DAY, "Food", "")], EXPENSES)
    rows = {r.id: r for r in L.goal_funding_gap(goals, income, expenses, "2024-12-31").collect()}
    assert (rows[1].gap, rows[1].monthly_savings, rows[1].months_needed) == (6000, 1000.0, 6.0)
    assert rows[2].gap is None and rows[2].months_needed is None
    assert (rows[3].gap, rows[3].months_needed) == (0, 0.0)
    assert (rows[4].gap, rows[4].months_needed) == (4, None)


def test_category_trend(spark):
    rows = [(k, "a", Decimal(n), dt.date(2024, m, 5), "Food", "") for k, (m, n) in enumerate([(1, 60), (1, 40), (2, 150), (4, 30)])]
    got = L.category_month_trend(spark.createDataFrame(rows, EXPENSES)).orderBy("period").collect()
    assert [(r.period, r.change, r.change_pct, r.grows) for r in got] == [
        ("2024-01", None, None, False), ("2024-02", 50, 50.0, True), ("2024-04", 30, None, True)]


def test_history_with_a_dominant_holder(spark):
    rows = [(3 * k, "house" if k % 10 else "b", Decimal(1), "Job", DAY, "") for k in range(3000)]
    got = L.income_history(spark.createDataFrame(rows, INCOME).repartition(7))
    counts = {r.owner: (r.n, r.low, r.high, r.d) for r in got.groupBy("owner").agg(
        F.count("*").alias("n"), F.min("sr_no").alias("low"), F.max("sr_no").alias("high"), F.countDistinct("sr_no").alias("d")).collect()}
    assert counts == {"house": (2700, 1, 2700, 2700), "b": (300, 1, 300, 300)}
    assert "id" not in got.columns


def test_long_rename_chain_is_one_component(spark):
    edges = spark.createDataFrame([(f"n{k:05}", f"n{k + 1:05}") for k in range(1200)], "a string, b string")
    assert [r.comp for r in components(edges).select("comp").distinct().collect()] == ["n00000"]


def test_posts_aiming_at_a_held_name_stay_apart(spark):
    users = spark.createDataFrame([("star", None, None), *[(f"u{k}", None, None) for k in range(40)]], USERS)
    posts = [(2**60 + k, None, "profile_update", f"u{k}", None, None, None, {"new_username": "star" if k else "free"}) for k in range(40)]
    final, outcomes = profile_updates(users, spark.createDataFrame(posts, FORM_POSTS))
    reasons = {r.seq: r.reject_reason for r in outcomes.collect()}
    assert reasons == {2**60 + k: "username_taken" if k else None for k in range(40)}
    assert {r.username for r in final.collect()} == {"star", "free", *(f"u{k}" for k in range(1, 40))}


def test_large_amounts_keep_their_cents(spark):
    row = spark.createDataFrame([(Decimal("1234567890123456.78"), Decimal("12.50"))], "a decimal(18,2), b decimal(18,2)")
    got = row.select(grouped_money(F.col("a")), short_float_text(F.col("a")), short_float_text(F.col("b"))).first()
    assert list(got) == ["1,234,567,890,123,456.78", "1234567890123456.8", "12.5"]


def test_grid_keeps_one_sum_per_group_while_reading(spark, capsys):
    expenses = spark.range(0, 60).selectExpr("concat('o', id % 2) AS owner", "'Food' AS category", "CAST(1 AS decimal(18,2)) AS amount",
                                             "add_months(DATE'2023-01-15', int(id div 2)) AS date")
    grid = L.month_category_grid(expenses)
    assert sorted((r.owner, r.month_no, int(r.expense)) for r in grid.collect()) == [
        (o, m, 3 if m <= 6 else 2) for o in ("o0", "o1") for m in range(1, 13)]
    grid.explain()
    first = [line for line in capsys.readouterr().out.splitlines() if "HashAggregate" in line][-1]
    assert first.count("partial_sum") == 1


def test_groups_over_several_slices_are_numbered_where_they_are(spark):
    """One huge group, one without a key and small ones; NULL amounts add nothing."""
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 10 < 7 THEN 'huge' WHEN id % 10 < 9 THEN concat('k', id % 40) END AS owner",
                                        "CASE WHEN id % 3 > 0 THEN id END AS amount")
    order = Window.partitionBy("owner").orderBy(F.desc("id"))
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    numbered = row_numbers(rows, ["owner"], [F.desc("id")], "number", partitions=7)
    before = totals_before(rows, ["owner"], [F.desc("id")], "amount", "before")
    assert sorted(numbered.select("id", "number").collect()) == sorted(rows.select("id", F.row_number().over(order).alias("number")).collect())
    assert {(r.id, r.before) for r in before.collect()} == {
        (r.id, r.before) for r in rows.select("id", F.coalesce(F.sum("amount").over(so_far), F.lit(0)).alias("before")).collect()}
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_labels_number_only_the_columns_that_they_show(spark):
    rows = [(7, "a", Decimal("84.07"), DAY, "Food", " Tea "), (3, "a", None, None, None, None), (5, None, Decimal(1), DAY, "Food", "x"), (9, "b", Decimal(180), DAY, "Food", "")]
    labels = L.expense_labels(spark.createDataFrame(rows, EXPENSES))
    assert {(r.id, r.sr_no, r.label, r.amount_text) for r in labels.collect()} == {
        (3, 1, "Sr No: 1 - None (None INR)", None), (7, 2, "Sr No: 2 -  Tea  (84.07 INR)", "₹84.07"), (9, 1, "Sr No: 1 -  (180.0 INR)", "₹180.00")}
    stored = labels._jdf.queryExecution().analyzed().collectLeaves().toString()
    assert "description" in stored and "category" not in stored and "date" not in stored
