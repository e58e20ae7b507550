"""Expense categorizer: TF-IDF text features and a random-forest classifier.

Text model: descriptions are lower-cased; terms are maximal runs of two or
more letters, digits or underscores; a NULL description is empty.  A term's
weight is its count times ``ln((1 + N) / (1 + df)) + 1`` and each row is
scaled to unit Euclidean norm.  Features are fitted on all labelled rows;
the forest (100 bootstrapped Gini trees, depth up to 30, square-root feature
subsets) is trained on the seeded 80% split.  Labels are used exactly as
written, so ' food', 'food' and 'Food' are three classes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import (CountVectorizer, ElementwiseProduct, IDF, IndexToString, Normalizer,
                                RegexTokenizer, StringIndexer)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Terms: maximal runs of two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms(description: Column) -> Column:
    """Array of the lower-cased terms of a description (NULL -> empty)."""
    return F.regexp_extract_all(F.lower(F.coalesce(description, F.lit(""))), F.lit(TERM_PATTERN), 0)


def tfidf_rows(labels: DataFrame) -> DataFrame:
    """``id, term, weight`` of every labelled description.

    Document frequencies are a per-term aggregate; the row count is a
    scalar subquery; norms are a per-id window over that id's few terms.
    """
    n_rows = labels.select(F.count(F.lit(1)).cast("double")).scalar()
    tf = (labels.select("id", F.explode(terms(F.col("description"))).alias("term"))
          .groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    raw = tf.join(df, "term").withColumn(
        "w", F.col("tf") * (F.log((F.lit(1.0) + n_rows) / (F.col("df") + 1)) + 1))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id")))
    return raw.select("id", "term", (F.col("w") / norm).alias("weight"))


def split_flag(seed: int = 42, test_share: float = 0.2) -> Column:
    """``is_test`` from a hash of (seed, id): stable under reruns and repartitioning."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(1_000_000))
    return bucket < F.lit(int(round(test_share * 1_000_000)))


def split(labels: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    return labels.select("id", split_flag(seed, test_share).alias("is_test"))


def _features(labels: DataFrame):
    """Fit the text-feature stages on all labelled rows."""
    tok = RegexTokenizer(inputCol="_text", outputCol="_terms", pattern=TERM_PATTERN, gaps=False,
                         toLowercase=True, minTokenLength=1)
    known = labels.select(F.explode(terms(F.col("description"))).alias("term")).distinct().count()
    cv = CountVectorizer(inputCol="_terms", outputCol="_tf", minDF=1.0, minTF=1.0, vocabSize=max(known, 1))
    idf = IDF(inputCol="_tf", outputCol="_idf0")
    with_text = labels.withColumn("_text", F.coalesce(F.col("description"), F.lit("")))
    fitted = Pipeline(stages=[tok, cv, idf]).fit(with_text)
    tok_m, cv_m, idf_m = fitted.stages
    # The library IDF is ln((N + 1) / (df + 1)); the weights here add 1.
    plus_one = ElementwiseProduct(inputCol="_tf", outputCol="_tfidf",
                                  scalingVec=Vectors.dense([v + 1.0 for v in idf_m.idf.toArray()]))
    norm = Normalizer(inputCol="_tfidf", outputCol="features", p=2.0)
    return [tok_m, cv_m, plus_one, norm]


def text_column(df: DataFrame) -> DataFrame:
    return df.withColumn("_text", F.coalesce(F.col("description"), F.lit("")))


def train(labels: DataFrame, seed: int = 42, test_share: float = 0.2, trees: int = 100,
          depth: int = 30) -> tuple[PipelineModel, DataFrame]:
    """Fit features on all rows and the forest on the labelled rows of the training split.

    Returns the full model (features, label index, forest, label names) and
    the labelled rows with ``is_test``.
    """
    labels = labels.withColumn("is_test", split_flag(seed, test_share))
    feature_stages = _features(labels)
    featurized = PipelineModel(stages=feature_stages).transform(text_column(labels))
    training = featurized.where(~F.col("is_test") & F.col("category").isNotNull())
    indexer = StringIndexer(inputCol="category", outputCol="_label", handleInvalid="keep",
                            stringOrderType="frequencyDesc").fit(training)
    forest = RandomForestClassifier(featuresCol="features", labelCol="_label", predictionCol="_pred",
                                    numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt",
                                    impurity="gini", bootstrap=True, subsamplingRate=1.0, seed=seed,
                                    maxMemoryInMB=1024, cacheNodeIds=True)
    forest_model = forest.fit(indexer.transform(training))
    names = IndexToString(inputCol="_pred", outputCol="predicted", labels=indexer.labels)
    model = PipelineModel(stages=feature_stages + [indexer, forest_model, names])
    return model, labels


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted`` to rows with a ``description`` column.

    The label-index stage only serves training; scoring skips it, and the
    forest is asked for its label only (no raw scores or probabilities).
    """
    return _scored(model.stages, text_column(rows)).drop(
        "_text", "_terms", "_tf", "_tfidf", "features", "rawPrediction", "probability", "_pred")


def _scored(stages: list, rows: DataFrame) -> DataFrame:
    used = []
    for stage in stages:
        name = stage.__class__.__name__
        if name == "StringIndexerModel":
            continue
        if name == "RandomForestClassificationModel":
            stage = stage.copy().setRawPredictionCol("").setProbabilityCol("")
        used.append(stage)
    return PipelineModel(stages=used).transform(rows)


def predict_by_text(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``predicted`` to rows, scoring each distinct set of known terms once.

    A prediction depends only on the terms the model knows, and a forest
    costs far more per row than a shuffle.  So each description is reduced to
    its term counts, and equal ones are scored once: lines that differ only in
    a reference number share one score.  The labels are joined back on a
    128-bit hash of the counts, never on the text.  A NULL description has no
    prediction.
    """
    names = [stage.__class__.__name__ for stage in model.stages]
    counted = names.index("CountVectorizerModel") + 1
    keys = [F.xxhash64("_tf").alias("_k1"), F.xxhash64(F.lit(1), "_tf").alias("_k2")]
    given = PipelineModel(stages=model.stages[:counted]).transform(
        text_column(rows.where(F.col("description").isNotNull()))).select(*rows.columns, "_tf", *keys)
    # Equal counts have equal keys.  As all columns are grouped by, rows are hashed and only distinct ones kept, not sorted.
    distinct = given.select("_k1", "_k2", "_tf").distinct()
    labels = _scored(model.stages[counted:], distinct).select("_k1", "_k2", "predicted")
    missing = rows.where(F.col("description").isNull()).withColumn("predicted", F.lit(None).cast("string"))
    return given.drop("_tf").join(labels, ["_k1", "_k2"]).select(*rows.columns, "predicted").unionByName(missing)
