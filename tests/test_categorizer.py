"""Text features, split and categorizer."""

import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledgerspark.operators import categorize as K
from ledgerspark.plans import categorizer_jobs as J
from ledgerspark.plans import ledger_reports as L
from ledgerspark.plans import reference_sql
from tests.compare import assert_same


def test_tfidf_matches_reference_sql(spark, sf001):
    assert_same(J.description_tfidf(spark, sf001), reference_sql("description_tfidf"), sf001)


def test_tfidf_odd_rows(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert_same(J.description_tfidf(spark, odd), reference_sql("description_tfidf"), odd)


def test_expense_labels_match_reference_sql(spark, sf001):
    assert_same(L.expense_labels(spark, sf001), reference_sql("expense_labels"), sf001)


def test_tfidf_rows_have_unit_norm(spark, sf001):
    norms = J.description_tfidf(spark, sf001).groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert norms and all(abs(r["s"] - 1) < 1e-9 for r in norms)


def test_tfidf_tokens(spark):
    # Made-up descriptions: a one-letter token, an apostrophe, mixed case, NULL.
    rows = [(1, "A Tea's  cup"), (2, "tea"), (3, None), (4, "x")]
    labels = spark.createDataFrame(rows, "id bigint, description string")
    got = {(r["id"], r["term"]): r["weight"] for r in K.tfidf_rows(labels).collect()}
    assert set(got) == {(1, "tea"), (1, "cup"), (2, "tea")}
    idf_tea = math.log(5 / 3) + 1
    idf_cup = math.log(5 / 2) + 1
    assert abs(got[(1, "tea")] - idf_tea / math.hypot(idf_tea, idf_cup)) < 1e-12
    assert got[(2, "tea")] == 1.0


def test_split_is_stable_and_near_share(spark, sf001):
    labels = J.labels_of(spark, sf001)
    a = {r["id"]: r["is_test"] for r in K.split(labels).collect()}
    b = {r["id"]: r["is_test"] for r in K.split(labels.repartition(7)).collect()}
    assert a == b
    n = len(a)
    tests = sum(a.values())
    assert abs(tests - 0.2 * n) <= max(3, 3 * math.sqrt(0.16 * n))
    more = spark.range(10**6, 10**6 + 1000).withColumn("description", F.lit("x"))
    c = {r["id"]: r["is_test"] for r in K.split(labels.select("id", "description").unionByName(more)).collect()}
    assert all(c[i] == a[i] for i in a)


def test_training_scores_and_reload(spark, sf001):
    scores, version = J.train_and_save(spark, sf001)
    s = scores.first()
    assert s["train_rows"] + s["test_rows"] == J.labels_of(spark, sf001).count()
    assert s["accuracy"] > s["majority_accuracy"]
    path = f"{J.model_root(spark, sf001)}/v={version}/model"
    model = PipelineModel.load(path)
    rows = J.labels_of(spark, sf001).select("id", "description")
    first = {r["id"]: r["predicted"] for r in K.predict(model, rows).collect()}
    again = {r["id"]: r["predicted"] for r in K.predict(PipelineModel.load(path), rows).collect()}
    assert first == again
    labels = {r["category"] for r in J.labels_of(spark, sf001).select("category").distinct().collect()}
    assert set(first.values()) <= labels


def test_categorize_equal_descriptions(spark, sf001):
    pred = J.expense_categorize(spark, sf001)
    exp = J.load(spark, sf001, "expenses")
    per_text = pred.join(exp, "id").groupBy("description").agg(F.count_distinct("predicted").alias("n"))
    assert per_text.where("n > 1").count() == 0
    assert pred.count() == exp.where("description IS NOT NULL AND description <> ''").count()


def test_rows_to_categorize_are_not_sorted(spark, sf001):
    plan = J.expense_categorize(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_expense_ingest_matches_validation(spark, sf001):
    from ledgerspark.plans import change_jobs as C
    rows = J.expense_ingest(spark, sf001)
    valid = C.expense_validation(spark, sf001).where("reject_reason IS NULL")
    assert rows.count() == valid.count()
    assert rows.join(valid, "seq", "left_anti").count() == 0
    max_id = J.load(spark, sf001, "expenses").agg(F.max("id")).first()[0]
    assert rows.where(F.col("id") <= max_id).count() == 0
    assert rows.where(F.col("category").isNull()).count() == 0
