"""Categorizer jobs: text features, split, training, scoring and expense ingest."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import categorize as K
from ledgerspark.operators import changes as C
from ledgerspark.operators import validate as V
from ledgerspark.plans.change_jobs import appended, publish_with_rejects
from ledgerspark.plans.params import ENTRY_LIMIT, SEED, TEST_SHARE
from ledgerspark.session import work_root
from ledgerspark.sources import versions
from ledgerspark.sources.tables import load, load_or_empty, read_category_labels, table_path


def labels_of(spark: SparkSession, root: str) -> DataFrame:
    return read_category_labels(spark, table_path(root, "category_labels"))


def model_root(spark: SparkSession, root: str) -> str:
    """Where the categorizer trained on ``root``'s labels is saved."""
    key = hashlib.sha1(table_path(root, "category_labels").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/ledgerspark/categorizer/{key}"


def description_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return K.tfidf_rows(labels_of(spark, root))


def label_split(spark: SparkSession, root: str, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    return K.split(labels_of(spark, root), seed, test_share)


def train_and_save(spark: SparkSession, root: str, seed: int = SEED,
                   test_share: float = TEST_SHARE) -> tuple[DataFrame, str]:
    """Train on ``root``'s labels, score the hold-out rows, save model and scores.

    Returns the one-row score table and the saved version.
    """
    model, labelled = K.train(labels_of(spark, root), seed, test_share)
    out = model_root(spark, root)
    version = versions.new_version()
    model.write().save(f"{out}/v={version}/model")
    # Scores come from the reloaded model, so they hold for what later jobs load.
    scored = K.predict(PipelineModel.load(f"{out}/v={version}/model"), labelled)
    training = labelled.where(~F.col("is_test"))
    top_label = (training.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.desc("n"), F.asc("category")).limit(1).select("category").scalar())
    test, train_ = F.col("is_test"), ~F.col("is_test")
    hit = F.col("predicted").eqNullSafe(F.col("category"))
    scores = scored.agg(
        F.count(F.when(train_, 1)).alias("train_rows"),
        F.count(F.when(test, 1)).alias("test_rows"),
        F.count_distinct(F.when(train_, F.col("category"))).alias("classes"),
        F.avg(F.when(test, F.when(hit, 1.0).otherwise(0.0))).alias("accuracy"),
        F.avg(F.when(test, F.when(F.col("category").eqNullSafe(top_label), 1.0).otherwise(0.0)))
        .alias("majority_accuracy"))
    versions.publish(spark, out, {"scores": scores}, version)
    return versions.read_published(spark, out, "scores", version), version


def categorizer_training(spark: SparkSession, root: str) -> DataFrame:
    return train_and_save(spark, root)[0]


def saved_model(spark: SparkSession, root: str) -> PipelineModel:
    """The latest saved categorizer of ``root``'s labels; trained once if none exists."""
    out = model_root(spark, root)
    version = versions.latest_version(spark, out)
    if version is None:
        version = train_and_save(spark, root)[1]
    return PipelineModel.load(f"{out}/v={version}/model")


def expense_categorize(spark: SparkSession, root: str) -> DataFrame:
    """Predicted category of every stored expense with a description."""
    expenses = load(spark, root, "expenses").where(F.col("description").isNotNull() & (F.col("description") != ""))
    return K.predict_by_text(saved_model(spark, root), expenses.select("id", "description")).select("id", "predicted")


def accepted_expenses(spark: SparkSession, root: str, limit=ENTRY_LIMIT) -> tuple[DataFrame, DataFrame]:
    """All expense adds with their reject reason, and the expense rows of the accepted ones."""
    checked = V.expense_adds(load(spark, root, "expense_entries"), load(spark, root, "income"), limit)
    accepted = checked.where(F.col("reject_reason").isNull()).select(
        "seq", "owner", "amount", "date", "category", "description")
    return checked, categorized(spark, root, accepted)


def expense_ingest(spark: SparkSession, root: str, limit=ENTRY_LIMIT) -> DataFrame:
    """Append accepted expense adds, filling missing categories by prediction."""
    work_root(spark)
    expenses = load_or_empty(spark, root, "expenses")
    checked, rows = accepted_expenses(spark, root, limit)
    rows = C.with_new_ids(rows, expenses).checkpoint()  # scored once; what is written is what is returned
    publish_with_rejects(spark, "expense_ingest", {},
                         {"expense_entries": checked.where(F.col("reject_reason").isNotNull())},
                         appends=appended(root, "expenses", expenses, rows))
    return rows.select("seq", "id", "owner", "amount", "date", "category", "description")


def categorized(spark: SparkSession, root: str, accepted: DataFrame) -> DataFrame:
    """Entry category when given, else the saved categorizer's prediction.

    Only rows without a category are scored; the rest skip the model.  The
    accepted rows are kept, as both parts and the distinct texts are taken from them.
    """
    work_root(spark)  # makes sure a reliable checkpoint folder is set
    accepted = accepted.checkpoint()
    given = accepted.where(F.col("category").isNotNull())
    missing = K.predict_by_text(saved_model(spark, root), accepted.where(F.col("category").isNull())) \
        .withColumn("category", F.col("predicted")).drop("predicted")
    return given.unionByName(missing.select(*given.columns))
