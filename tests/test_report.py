"""Report export: section laws and round trip."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.plans import health_reports as H
from ledgerspark.plans import report_export as R
from ledgerspark.sources.schemas import EXPENSES, INCOME


def test_report_sections(spark, sf0001):
    rows = R.period_report_export(spark, sf0001)
    per_owner = rows.groupBy("owner").agg(F.count(F.lit(1)).alias("n"), F.max("section_no").alias("m"),
                                          F.collect_list("section").alias("s"))
    got = per_owner.collect()
    owners = {r["owner"] for r in H.period_health_summary(spark, sf0001).select("owner").collect()}
    assert {r["owner"] for r in got} == owners
    for r in got:
        assert r["n"] in (10, 11) and r["m"] == r["n"]
    ordered = rows.where(F.col("section_no") <= 5).groupBy("section_no").agg(F.collect_set("section").alias("s"))
    assert {r["section_no"]: r["s"] for r in ordered.collect()} == {
        1: ["header"], 2: ["summary"], 3: ["income"], 4: ["expenses"], 5: ["health"]}
    assert rows.where((F.col("section") == "action") & F.col("text").contains("savings rate")).count() == len(owners)


def test_outlook_needs_five_rows_and_two_amounts_on_each_side(spark):
    # Made-up holders by the amounts of their income and expense rows.
    held = {"all": ([1] * 5, [1] * 5), "missing": ([1, 2, None, None, None], [None, 3, 4, None, None, None]), "four": ([1] * 4, [1] * 9),
            "one amount": ([1] * 5, [7, None, None, None, None]), "no spending": ([1] * 9, [])}
    rows = [[(k, owner, None if a is None else Decimal(a), dt.date(2024, 3, 1 + k)) for owner, sides in held.items() for k, a in enumerate(sides[side])] for side in (0, 1)]
    income = spark.createDataFrame([(k, o, a, "Job", d, "") for k, o, a, d in rows[0]], INCOME)
    expenses = spark.createDataFrame([(k, o, a, d, "Food", "") for k, o, a, d in rows[1]], EXPENSES)
    got = R.reports(income, expenses, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()
    assert {r.owner for r in got} == set(held)
    assert {r.owner for r in got if r.section == "outlook"} == {"all", "missing"}
    assert {r.text for r in got if r.owner == "missing" and r.section == "income"} == {"Top income source: Job with 3.00 INR (100.0%). Job: 3.00 INR (100.0%)"}
