"""Validation and merge jobs against their reference SQL."""

import os

import pytest

from ledgerspark.operators.changes import last_per_key, patch
from ledgerspark.plans import change_jobs as C

JOBS = {
    "expense_validation": C.expense_validation,
    "income_validation": C.income_validation,
    "goal_validation": C.goal_validation,
    "source_validation": C.source_validation,
    "signup_validation": C.signup_validation,
    "expense_edit_merge": C.expense_edit_merge,
    "income_edit_merge": C.income_edit_merge,
    "stock_sell": C.stock_sell,
    "serial_resolve": C.serial_resolve,
    "goal_saved_update": C.goal_saved_update,
    "source_registration": C.source_registration,
    "goal_ingest": C.goal_ingest,
    "income_ingest": C.income_ingest,
    "user_signup": C.user_signup,
}


def test_edits_do_not_sort_the_stored_table(spark, capsys):
    table = spark.range(0, 1000).selectExpr("id", "CAST(id AS decimal(18,2)) AS amount")
    edits = last_per_key(spark.range(0, 10).selectExpr("id AS seq", "id % 5 AS target", "CAST(-1 AS decimal(18,2)) AS amount"), "target", ["amount"])
    at_most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more edits than fit a broadcast
    try:
        changed = patch(table, edits, "target", {"amount": "amount"})
        assert changed.where("amount = -1").count() == 5 and changed.count() == 1000
        changed.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", at_most)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
