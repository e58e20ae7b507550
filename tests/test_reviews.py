"""Overdrafts, the ledger audit, double entries, portfolios and affordable companies."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import market, outcomes, review
from ledgerspark.operators.ranking import levels_below
from ledgerspark.plans import ledger_reports, market_jobs, reference_sql, review_jobs
from ledgerspark.sources.schemas import EXPENSES, GOALS, INCOME, SOURCES, STOCK_PURCHASES, USERS
from tests.compare import assert_same

JOBS = {
    "overdraft_periods": review_jobs.overdraft_periods,
    "ledger_audit": review_jobs.ledger_audit,
    "double_entry_review": review_jobs.double_entry_review,
    "account_statements": review_jobs.account_statements,
    "purchase_reconciliation": review_jobs.purchase_reconciliation,
    "source_listing": ledger_reports.source_listing,
    "affordable_counts": market_jobs.affordable_counts,
    "portfolio_performance": market_jobs.portfolio_performance,
    "portfolio_value_history": market_jobs.portfolio_value_history,
    "suggestion_backtest": market_jobs.suggestion_backtest,
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_dir, name, data):
    root = os.path.join(data_dir, data)
    assert_same(JOBS[name](spark, root), reference_sql(name), root)


def day(month, number):
    return dt.date(2024, month, number)


def spent(spark, rows):
    return spark.createDataFrame([(k, o, None if a is None else Decimal(a), d, "Food", t) for k, o, a, d, t in rows], EXPENSES)


def earned(spark, rows):
    return spark.createDataFrame([(k, o, None if a is None else Decimal(a), "Job", d, "") for k, (o, a, d) in enumerate(rows)], INCOME)


def test_overdrafts_end_when_the_balance_returns(spark):
    income = earned(spark, [("a", 30, day(5, 3)), ("a", 20, day(5, 10)), ("b", 5, day(1, 1)), ("c", 9, day(1, 2)), (None, 1, day(1, 1)), ("b", None, day(1, 1))])
    expenses = spent(spark, [(1, "a", 50, day(5, 1), ""), (2, "b", 5, day(1, 1), ""), (3, "b", 4, day(2, 1), ""), (4, "b", 4, day(2, 1), ""),
                             (5, "c", 9, day(1, 2), ""), (6, "b", 9, None, "")])
    got = sorted(review.overdraft_periods(income, expenses).collect())
    assert [tuple(r) for r in got] == [("a", day(5, 1), day(5, 9), Decimal(-50)), ("b", day(2, 1), None, Decimal(-8))]
    assert review.overdraft_periods(income.limit(0), expenses.limit(0)).count() == 0


def test_a_row_gives_one_line_per_broken_rule(spark):
    users = spark.createDataFrame([("a", None, None)], USERS)
    sources = spark.createDataFrame([(1, "a", "Job"), (2, "b", " "), (3, None, "x")], SOURCES)
    expenses = spent(spark, [(1, "A", None, None, None), (2, "a", 0, day(1, 1), ""), (3, None, -1, dt.date(2025, 1, 1), "")])
    goals = spark.createDataFrame([(1, "a", Decimal(5), Decimal(6), " "), (2, "a", Decimal(5), None, "x")], GOALS)
    lots = spark.createDataFrame([(1, "a", None, None, None, None, None, None, None, None)], STOCK_PURCHASES)
    income = earned(spark, [("a", 1, day(1, 1)), ("b", 1, day(1, 1))])
    tables = (users, expenses, income, sources, goals, lots)
    got = {tuple(r) for r in review.ledger_audit(*tables, "2024-12-31").collect()}
    owners = {("expenses", 1, "unknown_owner"), ("income", 1, "unknown_owner"), ("sources", 2, "unknown_owner")}
    assert got == owners | {
        ("expenses", 1, "bad_amount"), ("expenses", 1, "bad_date"), ("expenses", 3, "unknown_owner"), ("expenses", 3, "bad_amount"), ("expenses", 3, "bad_date"),
        ("income", 1, "unregistered_source"), ("sources", 2, "blank_text"), ("sources", 3, "unknown_owner"), ("goals", 1, "bad_saved"), ("goals", 1, "blank_text"),
        ("stock_purchases", 1, "bad_quantity")}
    known = users.unionByName(spark.createDataFrame([("b", None, None), ("A", None, None)], USERS))
    assert got - {tuple(r) for r in review.ledger_audit(known, *tables[1:], "2024-12-31").collect()} == owners


def test_double_entries_name_their_original(spark):
    rows = [(9, "a", 1, day(1, 1), ""), (4, "a", 1, day(1, 1), ""), (7, "a", 1, day(1, 1), ""), (5, "a", 1, day(1, 1), " "), (6, "a", 1, day(1, 1), None),
            (8, "a", 1, day(1, 1), None), *[(100 + k, "hot", 2, day(1, 1), "tea " * 500) for k in range(2000)]]
    expenses = spent(spark, rows)
    got = review.double_entries(expenses).cache()
    assert [tuple(r) for r in got.where("owner = 'a'").select("id", "first_id", "copy_no").orderBy("id").collect()] == [(7, 4, 1), (9, 4, 2)]
    assert got.where("owner = 'hot' AND first_id = 100 AND copy_no = id - 100").count() == 1999
    assert review.double_entries(expenses.join(got, "id", "left_anti")).count() == 0


def test_lots_are_valued_at_quote_or_selling_price(spark):
    lot = lambda k, symbol, quantity, price, sold, sell: (k, "a", symbol, None, day(1, 1), quantity, price, sold, sell, None)
    lots = spark.createDataFrame([lot(1, "X", 10, 50.0, False, None), lot(2, "X", 10, 50.0, True, 40.0), lot(3, "Y", 1, 0.0, None, 9.0),
                                  lot(4, "Z", 1, 1.0, False, None), lot(5, "X", None, 1.0, True, None)], STOCK_PURCHASES)
    quotes = spark.createDataFrame([("X", 60.0), ("Y", 5.0), ("Z", None)], "symbol string, close double")
    got = {r.id: tuple(r)[4:] for r in market.lot_performance(lots, quotes).collect()}
    assert got == {1: (60.0, 500.0, 600.0, 100.0, 20.0), 2: (40.0, 500.0, 400.0, -100.0, -20.0), 3: (5.0, 0.0, 5.0, 5.0, None),
                   4: (None, 1.0, None, None, None), 5: (None, None, None, None, None)}


def test_affordable_counts_equal_the_pairs(spark, sf001):
    pairs = market_jobs.affordable_pairs(spark, sf001).groupBy("owner").count()
    counts = market_jobs.affordable_counts(spark, sf001).where("affordable > 0").select("owner", "affordable")
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, counts.collect()))


def test_levels_below_with_ties_nulls_and_a_hot_value(spark):
    rows = spark.range(4000).select(F.when(F.col("id") < 3000, 5.0).otherwise(F.col("id") / 100).alias("v"), "id")
    levels = [3.0, 5.0, 5.0, 33.3, None, -1.0]
    got = levels_below(rows, "v", spark.createDataFrame([(x,) for x in levels], "x double"), "x", "n", "above").collect()
    real = [x for x in levels if x is not None]
    assert len(got) == 4000
    assert all(r.n == sum(x <= r.v for x in real) and r.above == min((x for x in real if x > r.v), default=None) for r in got)
    none = levels_below(rows, "v", spark.createDataFrame([], "x double"), "x", "n", "above")
    assert none.where("n = 0 AND above IS NULL").count() == 4000


def test_source_listing_of_some_owners(spark, sf001):
    everyone = ledger_reports.source_listing(spark, sf001)
    owners = [r.owner for r in everyone.select("owner").distinct().orderBy("owner").limit(3).collect()]
    some = ledger_reports.source_listing(spark, sf001, owners)
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, everyone.where(F.col("owner").isin(owners)).collect()))


def test_an_edited_booking_is_missing_and_left_over(spark):
    lot = (1, "a", "X", "Acme", day(1, 1), 10, 50.0, False, None, None)
    booked = [(1, "a", Decimal(450), day(1, 1), "Stocks", "Acme"), (2, "a", Decimal(500), day(1, 1), "Food", "Acme")]
    got = review.purchase_reconciliation(spark.createDataFrame([lot], STOCK_PURCHASES), spark.createDataFrame(booked, EXPENSES))
    assert {(r.amount, r.missing) for r in got.collect()} == {(Decimal(500), 1), (Decimal(450), -1)}


def test_costs_are_rounded_from_the_shortest_decimal(spark):
    rows = [(1, 1.005, "1.01"), (3, 0.335, "1.01"), (1, 2.675, "2.68"), (1, -0.125, "-0.13"), (1, 1e30, "1" + "0" * 30 + ".00"), (1, 1e300, None), (None, 1.0, None)]
    got = spark.createDataFrame([r[:2] for r in rows], "q bigint, p double").select(review.lot_cost(F.col("q"), F.col("p")).cast("string")).collect()
    assert [r[0] for r in got] == [r[2] for r in rows]


def test_portfolios_follow_prices_until_the_sale(spark):
    lot = lambda k, owner, symbol, bought, sold, sell: (k, owner, symbol, None, bought, 10, 50.0, sold, None, sell)
    lots = spark.createDataFrame([
        lot(1, "a", "X", day(3, 1), True, day(3, 5)), lot(2, "b", "new", day(3, 6), None, None), lot(3, "b", None, day(3, 7), False, None),
        lot(4, "c", "X", day(3, 1), True, None), lot(5, "c", "X", None, False, None), lot(6, "c", "X", day(3, 4), True, day(3, 4)),
        lot(7, "d", "old", day(2, 1), True, day(3, 2))], STOCK_PURCHASES)
    closes = spark.createDataFrame([("X", day(3, 1), 50.0), ("X", day(3, 2), None), ("X", day(3, 4), 60.0), ("new", day(3, 7), 5.0),
                                    ("old", day(1, 1), 1.0), ("old", day(1, 2), 2.0)], "symbol string, date date, close double")
    got = lambda start: {tuple(r) for r in outcomes.portfolio_values(lots, closes, start, day(3, 7)).collect()}
    assert got(day(3, 1)) == {
        *[("a", day(3, n), 1, 500.0, 500.0, 0) for n in (1, 2, 3)], ("a", day(3, 4), 1, 500.0, 600.0, 0),
        ("b", day(3, 6), 1, 500.0, 0.0, 1), ("b", day(3, 7), 2, 1000.0, 50.0, 1), ("d", day(3, 1), 1, 500.0, 20.0, 0)}
    assert got(day(3, 3)) == {r for r in got(day(3, 1)) if r[1] >= day(3, 3)}


def test_later_rows_leave_earlier_suggestions_alone(spark):
    companies = spark.createDataFrame([(0, "X", "Ex"), (1, "Y", "Why"), (2, "X", "Ex"), (3, None, "None"), (4, "Z", "Zed")], "position bigint, symbol string, company_name string")
    closes = spark.createDataFrame([("X", day(1, 5), 10.0), ("X", day(3, 5), 15.0), ("Y", day(1, 5), 20.0), ("Y", day(3, 1), None), ("Z", day(1, 9), 0.0)],
                                   "symbol string, date date, close double")
    income = earned(spark, [("a", 10, day(1, 31)), ("b", 50, day(1, 2)), ("b", None, day(1, 2)), (None, 99, day(1, 1)), ("c", 9, day(1, 1))])
    quotes = outcomes.quotes_on(companies, closes, [day(1, 31), day(2, 29)], day(3, 31))
    got = lambda expenses: {tuple(r) for r in outcomes.suggestion_outcomes(outcomes.balances_on(income, spent(spark, expenses), [day(1, 31), day(2, 29)]), quotes).collect()}
    january = {(day(1, 31), 0, "X", "Ex", 2, 10.0, 15.0, 50.0), (day(1, 31), 2, "X", "Ex", 2, 10.0, 15.0, 50.0), (day(1, 31), 1, "Y", "Why", 1, 20.0, None, None)}
    assert got([]) == january | {(day(2, 29), *r[1:]) for r in january}
    assert got([(1, "b", 50, day(2, 1), ""), (2, "a", 1, None, "")]) == january | {(day(2, 29), p, "X", "Ex", 1, 10.0, 15.0, 50.0) for p in (0, 2)}


def test_double_entries_move_long_descriptions_once(spark, capsys):
    # Made-up receipts: two are repeated, the others are alike only in their first part.
    expenses = spark.range(0, 400).selectExpr("id", "'a' AS owner", "DATE'2024-05-01' AS date", "CAST(5 AS decimal(18,2)) AS amount",
                                              "'Food' AS category", "concat(repeat('milk ', 50), greatest(id, 2)) AS description")
    found = review.double_entries(expenses)
    assert [(r.id, r.first_id, r.copy_no) for r in found.orderBy("id").collect()] == [(1, 0, 1), (2, 0, 2)]
    # Entries without a repeat are gone before the full comparison, so the ledger is not read again for it.
    found.explain()
    assert "Range (0, 400" not in capsys.readouterr().out
