"""Toxicity by a bidirectional gated recurrent network.

Each word enters as the sum of a learned vector of the word and the mean of
learned vectors of its character triples, so altered spellings stay close.  The
network reads windows of words that overlap by half in both directions, and an
attention layer weighs the states of a window before the verdict.  A document
is as toxic as its worst window.  Training and scoring are plain numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.labelled import labelled_texts
from ledgerspark.llm.language import held_out
from ledgerspark.llm.texts import ALNUM, slices, text_bytes, word_hashes, word_spans

#: The model learns from at most this many documents of either label.
SAMPLE_DOCS = 800
WINDOW = 24
STEP = 12
THRESHOLD = 0.3

_WORD_BITS, _CHAR_BITS = 13, 12
_SIZE = 8
#: Words and triples of fewer documents keep a zero vector, or the model would learn documents by heart.
_LEAST_DOCS = 4
_SLICE = 1 << 20

_LETTERS = np.where(ALNUM, np.arange(256), 0)
_LETTERS[65:91] += 32


def inputs(column: pa.Array):
    """For stretches of texts: word numbers, character triples, where each word's triples start, and each text's words."""
    data, offsets = text_bytes(column)
    for i, j in slices(offsets, _SLICE):
        part, own = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        starts, ends, first = word_spans(part, own)
        words = (word_hashes(part, starts, ends) >> np.uint64(64 - _WORD_BITS)).astype(np.int32)
        letters = _LETTERS[part]
        before, earlier = np.zeros_like(letters), np.zeros_like(letters)
        before[1:], earlier[2:] = letters[:-1], letters[:-2]
        heads = own[:-1][own[:-1] < len(part)]
        before[heads] = earlier[heads] = 0
        earlier[np.minimum(heads + 1, len(part) - 1)] = 0
        triples = ((earlier * 961 + before * 31 + letters) * 0x9E3779B1 >> 8 & (1 << _CHAR_BITS) - 1)[ALNUM[part]]
        yield words, triples.astype(np.int32), np.concatenate([[0], np.cumsum(ends - starts)]), first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of every window, and each text's first window; a text has one at least."""
    counts = np.diff(first)
    number = 1 + np.maximum(0, -(-(counts - WINDOW) // STEP))
    text = np.repeat(np.arange(len(counts)), number)
    begins = np.concatenate([[0], np.cumsum(number)])
    at = (np.arange(begins[-1]) - begins[text]) * STEP
    return first[text] + at, np.minimum(WINDOW, counts[text] - at), begins


def _vectors(model: dict, words, triples, cuts) -> np.ndarray:
    """The input vector of each word, with a zero vector after the last for places past a window's end."""
    out = np.zeros((len(words) + 1, _SIZE), dtype=np.float32)
    if len(words):
        out[:-1] = np.add.reduceat(model["chars"][triples], cuts[:-1], axis=0) / np.diff(cuts)[:, None] + model["words"][words]
    return out


def _places(starts: np.ndarray, sizes: np.ndarray, last: int) -> np.ndarray:
    """Word at each step of each window; ``last`` past its end."""
    step = np.arange(WINDOW)[:, None]
    return np.where(step < sizes, starts + step, last)


def _read(model: dict, way: str, x: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
    """States of one direction; ``x`` is (steps, windows, inputs)."""
    state = np.zeros((x.shape[1], _SIZE), dtype=np.float32)
    states = np.zeros((WINDOW, x.shape[1], _SIZE), dtype=np.float32)
    own = x @ model["in" + way] + model["bias" + way]
    loop = model["loop" + way]
    for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
        fed = state @ loop
        gates = 0.5 + 0.5 * np.tanh(0.5 * (own[t][:, :2 * _SIZE] + fed[:, :2 * _SIZE]))
        keep, reset = gates[:, :_SIZE], gates[:, _SIZE:]
        new = np.tanh(own[t][:, 2 * _SIZE:] + reset * fed[:, 2 * _SIZE:])
        if trace is not None:
            trace.append((t, state, fed, keep, reset, new))
        state = (new + keep * (state - new)) * mask[t]
        states[t] = state
    return states


def _forward(model: dict, x: np.ndarray, mask: np.ndarray, traces=(None, None)):
    """Log-odds of each window, and what the backward pass needs."""
    states = np.concatenate([_read(model, way, x, mask, trace) for way, trace in zip("fb", traces)], axis=2)
    weights = np.exp(np.clip(states @ model["attend"], -30, 30)) * mask[:, :, 0]
    weights /= np.maximum(weights.sum(axis=0), 1e-9)
    pooled = np.einsum("tw,twh->wh", weights, states)
    return pooled @ model["out"] + model["shift"][0], states, weights, pooled


def window_scores(model: dict, words, triples, cuts, first) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of every window of a stretch of texts, and the windows."""
    vectors = _vectors(model, words, triples, cuts)
    starts, sizes, begins = windows(first)
    scores = np.zeros(len(starts), dtype=np.float32)
    for k in range(0, len(starts), 4096):
        at = _places(starts[k:k + 4096], sizes[k:k + 4096], len(words))
        scores[k:k + 4096] = _forward(model, vectors[at], (at < len(words))[:, :, None].astype(np.float32))[0]
    return scores, starts, sizes, begins


def _learn(model: dict, moments: dict, known: dict, batch, target: np.ndarray, rate: float) -> None:
    """One gradient step on chosen windows, back through time in both directions; ``known`` marks the vectors to learn."""
    words, triples, cuts, starts, sizes = batch
    at = _places(starts, sizes, len(words))
    mask = (at < len(words))[:, :, None].astype(np.float32)
    real = at < len(words)
    used, counts = at[real], np.diff(cuts)[at[real]]
    ends = np.cumsum(counts)
    triple = triples[np.repeat(cuts[used] - ends + counts, counts) + np.arange(counts.sum())]
    x = np.zeros((*at.shape, _SIZE), dtype=np.float32)
    x[real] = _vectors(model, words[used], triple, np.concatenate([[0], ends]))[:-1]
    traces = ([], [])
    odds, states, weights, pooled = _forward(model, x, mask, traces)
    error = ((1 / (1 + np.exp(-odds)) - target) / len(target)).astype(np.float32)
    slopes = {"out": pooled.T @ error, "shift": error.sum()[None]}
    to_pooled = error[:, None] * model["out"]
    to_states = weights[:, :, None] * to_pooled
    to_weight = weights * (np.einsum("twh,wh->tw", states, to_pooled) - (pooled * to_pooled).sum(axis=1))
    to_states += to_weight[:, :, None] * model["attend"]
    slopes["attend"] = np.einsum("tw,twh->h", to_weight, states)
    to_x = np.zeros_like(x)
    for way, trace, part in zip("fb", traces, (slice(0, _SIZE), slice(_SIZE, 2 * _SIZE))):
        loop, back = model["loop" + way], np.zeros((x.shape[1], _SIZE), np.float32)
        to_own, to_loop = np.zeros((WINDOW, x.shape[1], 3 * _SIZE), np.float32), np.zeros_like(loop)
        for t, state, fed, keep, reset, new in reversed(trace):
            back = (back + to_states[t][:, part]) * mask[t]
            to_new = back * (1 - keep) * (1 - new ** 2)
            to_keep = back * (state - new) * keep * (1 - keep)
            to_reset = to_new * fed[:, 2 * _SIZE:] * reset * (1 - reset)
            to_own[t] = np.concatenate([to_keep, to_reset, to_new], axis=1)
            to_fed = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
            to_loop += state.T @ to_fed
            back = back * keep + to_fed @ loop.T
        slopes |= {"loop" + way: to_loop, "bias" + way: to_own.sum(axis=(0, 1)), "in" + way: np.einsum("twi,two->io", x, to_own)}
        to_x += to_own @ model["in" + way].T
    to_x = to_x[real]
    slopes["words"] = np.zeros_like(model["words"])
    np.add.at(slopes["words"], words[used], to_x)
    slopes["chars"] = np.zeros_like(model["chars"])
    np.add.at(slopes["chars"], triple, np.repeat(to_x / counts[:, None], counts, axis=0))
    moments["step"] += 1
    for name, slope in slopes.items():
        slope = slope * known[name] if name in known else slope
        mean, square = moments[name]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        model[name] -= rate * mean / (1 - 0.9 ** moments["step"]) / (np.sqrt(square / (1 - 0.99 ** moments["step"])) + 1e-7)


def fit(texts: list[str], labels: list[int], rounds: int = 6, seed: int = 3) -> dict | None:
    """A model that learns which window makes a document toxic; None unless both labels occur.

    In each round the worst windows of every document stand for it, and are learned twice.
    At first, the worst are those with the word most typical of toxic documents.
    """
    if len(set(labels)) < 2:
        return None
    random = np.random.default_rng(seed)
    draw = lambda *shape, by=0.3: random.normal(0, by, shape).astype(np.float32)
    model = {"words": draw(1 << _WORD_BITS, _SIZE, by=0.1), "chars": draw(1 << _CHAR_BITS, _SIZE, by=0.1),
             "attend": draw(2 * _SIZE), "out": draw(2 * _SIZE), "shift": np.zeros(1, np.float32)}
    for way in "fb":
        model |= {"in" + way: draw(_SIZE, 3 * _SIZE), "loop" + way: draw(_SIZE, 3 * _SIZE), "bias" + way: np.zeros(3 * _SIZE, np.float32)}
    moments = {name: (np.zeros_like(v), np.zeros_like(v)) for name, v in model.items()} | {"step": 0}
    target, stretches, done = np.array(labels, dtype=np.float32), [], 0
    seen = {"words": np.zeros((1 << _WORD_BITS, 2)), "chars": np.zeros((1 << _CHAR_BITS, 2))}
    for stretch in inputs(pa.array(texts, pa.large_string())):
        stretches.append((stretch, target[done:done + len(stretch[3]) - 1]))
        done += len(stretch[3]) - 1
        words, triples, cuts, first = stretch
        for a, b, toxic in zip(first, first[1:], stretches[-1][1].astype(int)):
            seen["words"][np.unique(words[a:b]), toxic] += 1
            seen["chars"][np.unique(triples[cuts[a]:cuts[b]]), toxic] += 1
    known = {name: (count.sum(axis=1) >= _LEAST_DOCS)[:, None] for name, count in seen.items()}
    typical = np.log((seen["words"][:, 1] + 0.5) / target.sum() * (1 - target).sum() / (seen["words"][:, 0] + 0.5)) * known["words"][:, 0]
    for name, own in known.items():
        model[name] *= own
    for turn in range(rounds):
        for (words, triples, cuts, first), own in stretches:
            if turn:
                scores, starts, sizes, begins = window_scores(model, words, triples, cuts, first)
            else:
                starts, sizes, begins = windows(first)
                scores = np.append(typical[words], -9)[_places(starts, sizes, len(words))].max(axis=0)
            text = np.repeat(np.arange(len(own)), np.diff(begins))
            order = np.lexsort((-scores, text))
            worst = order[np.arange(len(order)) - begins[text[order]] < (2 if turn < 2 else 1)]
            for batch in np.array_split(np.concatenate([random.permutation(worst) for _ in range(2)]), max(1, len(worst) // 32)):
                _learn(model, moments, known, (words, triples, cuts, starts[batch], sizes[batch]), own[text[batch]],
                       0.02 if turn < rounds - 2 else 0.005)
    return model


def toxicity_score(text: Column, model: dict | None) -> Column:
    """How likely each text is toxic, from 0 to 1: that of its worst window.

    Null texts and texts without words are one empty window.  Without a model every score is 0.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    def score(column: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.zeros(len(column)))
        found = [np.zeros(0)]
        for stretch in inputs(column):
            scores, _, _, begins = window_scores(shared.value, *stretch)
            found.append(np.maximum.reduceat(scores, begins[:-1]).astype(float))
        return pa.array(1 / (1 + np.exp(-np.concatenate(found))))

    return F.arrow_udf(score, "double")(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every stored document, learned from three quarters of the labels."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = fit(*labelled_texts(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)), "toxic", SAMPLE_DOCS))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
