"""Text quality by a factorisation machine.

A document's features are its distinct words, hashed, statistics of its
structure, and its recorded size.  Every pair of features interacts with the
inner product of two short vectors.  The sum over all pairs is half the
difference between the squared sum and the sum of squares of the vectors, so a
document is scored in time linear in its number of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.labelled import labelled_texts
from ledgerspark.llm.language import held_out
from ledgerspark.llm.texts import slices, text_bytes, word_hashes, word_spans

#: The model learns from at most this many documents of either label.
SAMPLE_DOCS = 1_500
RANK = 8

_WORD_BITS = 14
_BINS = 24
_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "line": (10,), "blank": (32, 9),
          "stop": (33, 44, 46, 63), "wide": range(128, 256)}
_FEATURES = (1 << _WORD_BITS) + _BINS * (len(_KINDS) + 5)


def _shares(part: np.ndarray, own: np.ndarray) -> list[np.ndarray]:
    sizes = np.maximum(np.diff(own), 1)
    out = []
    for codes in _KINDS.values():
        table = np.zeros(256, dtype=bool)
        table[list(codes)] = True
        out.append(np.diff(np.concatenate([[0], np.cumsum(table[part], dtype=np.int64)])[own]) / sizes)
    return [*out, np.maximum(0, 1 - sum(out))]


def features(column: pa.Array, sizes: np.ndarray):
    """For stretches of texts: feature numbers, their values, and where each text's features start."""
    data, offsets = text_bytes(column)
    for i, j in slices(offsets):
        part, own = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        starts, ends, first = word_spans(part, own)
        words, texts = np.diff(first), np.arange(j - i)
        keys = np.repeat(texts, words) << _WORD_BITS | (word_hashes(part, starts, ends) >> np.uint64(64 - _WORD_BITS)).astype(np.int64)
        keys = np.unique(keys)
        of_text = keys >> _WORD_BITS
        distinct = np.bincount(of_text, minlength=j - i)
        lengths = np.diff(np.concatenate([[0], np.cumsum(ends - starts)])[first]) / np.maximum(words, 1)
        levels = [np.sqrt(s) * (_BINS - 1) for s in _shares(part, own)]
        levels += [distinct / np.maximum(words, 1) * (_BINS - 1), lengths, np.log2(words + 1), np.log2(np.maximum(sizes[i:j], 0) + 1)]
        at = np.stack([(1 << _WORD_BITS) + _BINS * k + np.clip(v, 0, _BINS - 1).astype(np.int64) for k, v in enumerate(levels)], axis=1)
        order = np.argsort(np.concatenate([of_text, np.repeat(texts, len(levels))]), kind="stable")
        numbers = np.concatenate([keys & (1 << _WORD_BITS) - 1, at.ravel()])[order]
        values = np.concatenate([1 / np.sqrt(distinct[of_text]), np.full(at.size, 0.5)])[order].astype(np.float32)
        yield numbers, values, np.concatenate([[0], np.cumsum(distinct + len(levels))])


def _margins(model: np.ndarray, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's log-odds and its sum of vectors; ``model`` holds a weight and a vector per feature."""
    own = model[numbers] * values[:, None]
    sums = np.add.reduceat(own, starts[:-1], axis=0)
    squares = np.add.reduceat((own[:, 1:] ** 2).sum(axis=1), starts[:-1])
    return sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums


def fit(texts: list[str], labels: list[int], sizes: list[int], epochs: int = 8, seed: int = 5) -> np.ndarray | None:
    """A model by logistic loss and adaptive gradient steps; None unless both labels occur."""
    if len(set(labels)) < 2:
        return None
    random, target = np.random.default_rng(seed), np.array(labels, dtype=np.float32)
    numbers, values, starts = [], [], [0]
    for own, weight, cuts in features(pa.array(texts, pa.large_string()), np.array(sizes)):
        numbers.append(own)
        values.append(weight)
        starts += (cuts[1:] + starts[-1]).tolist()
    numbers, values, starts = np.concatenate(numbers), np.concatenate(values), np.array(starts)
    model = np.zeros((_FEATURES, 1 + RANK), dtype=np.float32)
    model[:, 1:] = random.normal(0, 0.05, (_FEATURES, RANK))
    steps = np.full_like(model, 1e-3)
    balance = np.where(target == 1, 0.5 / max(target.mean(), 1e-3), 0.5 / max(1 - target.mean(), 1e-3))
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(target)), max(1, len(target) // 128)):
            counts = starts[batch + 1] - starts[batch]
            cuts = np.concatenate([[0], np.cumsum(counts)])
            at = np.repeat(starts[batch] - cuts[:-1], counts) + np.arange(cuts[-1])
            n, x = numbers[at], values[at][:, None]
            margin, sums = _margins(model, n, x[:, 0], cuts)
            error = np.repeat((1 / (1 + np.exp(-margin)) - target[batch]) * balance[batch], counts)[:, None]
            slope = np.repeat(sums, counts, axis=0) - model[n] * x
            slope[:, 0] = 1
            total = np.zeros_like(model)
            np.add.at(total, n, error * x * slope)
            total = total / len(batch) + 1e-5 * model
            steps += total ** 2
            model -= 0.1 * total / np.sqrt(steps)
    return model


def quality_score(text: Column, size: Column, model: np.ndarray | None) -> Column:
    """How likely each text has label 1, from 0 to 1; ``size`` is its recorded number of characters.

    Null texts are empty ones, and an unknown size is zero.  Without a model every score is 0.5.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def score(column: pa.Array, sizes: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.full(len(column), 0.5))
        found = [_margins(shared.value, *own)[0] for own in features(column, sizes.fill_null(0).to_numpy(zero_copy_only=False))]
        return pa.array(1 / (1 + np.exp(-np.concatenate([np.zeros(0), *found]))))

    return F.arrow_udf(score, "double")(text, size.cast("bigint"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every stored document, learned from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    texts, marks = labelled_texts(docs, labels.where(~held_out(F.col("doc_id"), 3, 1)), "quality", SAMPLE_DOCS)
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"),
                         quality_score(F.col("text"), F.col("n_chars"), fit(texts, marks, [len(t) for t in texts])).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
