"""Ledger and health jobs against their reference SQL at sf0.01."""

import pytest

from ledgerspark.plans import health_reports as H
from ledgerspark.plans import ledger_reports as L
from ledgerspark.plans import reference_sql
from tests.compare import assert_same

JOBS = {
    "owner_balance": L.owner_balance,
    "month_name_totals": L.month_name_totals,
    "income_by_source": L.income_by_source,
    "expense_by_category": L.expense_by_category,
    "month_category_grid": L.month_category_grid,
    "daily_expenses": L.daily_expenses,
    "monthly_expenses": L.monthly_expenses,
    "month_breakdown": L.month_breakdown,
    "month_balance": L.month_balance,
    "active_periods": L.active_periods,
    "income_by_grain": L.income_by_grain,
    "ledger_serials": L.ledger_serials,
    "expense_history": L.expense_history,
    "wide_ledger": L.wide_ledger,
    "ledger_timeline": L.ledger_timeline,
    "ledger_month_keys": L.ledger_month_keys,
    "month_bounds": L.month_bounds,
    "income_gate": L.income_gate,
    "email_lookup": L.email_lookup,
    "goal_progress": L.goal_progress,
    "purchase_listing": L.purchase_listing,
    "period_health_summary": H.period_health_summary,
    "period_balance": H.period_balance,
    "savings_rate_tiers": H.savings_rate_tiers,
    "expense_ratio_tiers": H.expense_ratio_tiers,
    "monthly_averages": H.monthly_averages,
    "category_shares": H.category_shares,
    "top_categories": H.top_categories,
}


@pytest.mark.parametrize("name", ["expense_history", "ledger_serials", "month_category_grid"])
def test_odd_rows(spark, data_dir, name):
    import os
    odd = os.path.join(data_dir, "odd")
    assert_same(JOBS[name](spark, odd), reference_sql(name), odd)


def test_lookup_and_income_gates(spark):
    from ledgerspark.operators.ledger import for_owners, lookup, with_income, without_income
    # Made-up holders; 'Ravi' and 'ravi' differ.
    users = spark.createDataFrame([("ravi", "R", None), ("Ravi", "R2", "r@x")], "username string, name string, email string")
    keys = spark.createDataFrame([("ravi",), ("Ravi",), ("nobody",)], "username string")
    got = {r["username"]: (r["found"], r["email"]) for r in lookup(users, "username", keys, {"email": ""}).collect()}
    assert got == {"ravi": (True, None), "Ravi": (True, "r@x"), "nobody": (False, "")}
    income = spark.createDataFrame([("ravi", 0), (None, 5)], "owner string, amount int")
    rows = spark.createDataFrame([("ravi", 1), ("Ravi", 2), (None, 3)], "owner string, x int")
    assert [r["x"] for r in with_income(rows, income).collect()] == [1]
    assert sorted(r["x"] for r in without_income(rows, income).collect()) == [2, 3]
    assert [r["x"] for r in for_owners(rows, ["Ravi"], ["x"]).collect()] == [2]
