"""Benchmark decontamination by winnowing.

Every text keeps the smallest hash of five consecutive words in each window of
six such hashes.  Two texts that share ten words in a row therefore keep at
least one hash in common, whatever surrounds the shared words.  Documents and
benchmark items meet on these fingerprints, and each meeting is extended word
by word to the left and right; only shared spans of ten words or more count.

Benchmark items shorter than ten words are one window as a whole: the
documents keep the hashes of all word groups of exactly those lengths.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import mix, release, slices, small_batches, text_bytes, word_hashes, word_spans
from ledgerspark.session import work_root

SPAN = 10
GRAM = 5
WINDOW = SPAN - GRAM + 1
SLOT_BITS = 22

MARKS = "struct<n_words: bigint, marks: array<struct<fp: bigint, lead: int, size: int, words: array<string>, at: array<int>>>>"


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word."""
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[k:k + len(total)]
    return mix(total + np.uint64(size))


def _winnow(words: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the kept runs; ``stop`` is the end of each word's text."""
    if len(words) < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = _grams(words, GRAM)
    windows = np.flatnonzero(np.arange(len(words) - SPAN + 1) + SPAN <= stop[:len(words) - SPAN + 1])
    least, at = grams[windows], windows
    for k in range(1, WINDOW):
        other = grams[windows + k]
        closer = other <= least
        least, at = np.where(closer, other, least), np.where(closer, windows + k, at)
    kept = np.zeros(len(grams), dtype=bool)
    kept[at] = True
    at = np.flatnonzero(kept)
    return at, grams[at]


def _marker(slots, lengths: tuple[int, ...] | None):
    """Arrow function from texts to their word counts and fingerprints.

    ``slots`` (a broadcast bitmap) leaves only fingerprints that a benchmark
    item may hold.  ``lengths`` are the short word groups to keep; None keeps
    a text of fewer than ten words as one group.
    """

    def wanted(at, hashes):
        if slots is None:
            return zip(at.tolist(), hashes.tolist())
        slot = hashes >> np.uint64(64 - SLOT_BITS)
        hit = (slots.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return zip(at[hit].tolist(), hashes[hit].tolist())

    def mark(column: pa.Array) -> pa.Array:
        data, offsets = text_bytes(column)
        out = []
        for i, j in slices(offsets):
            part, own = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            starts, ends, first = word_spans(part, own)
            words, counts = word_hashes(part, starts, ends), np.diff(first)
            stop = np.repeat(first[1:], counts)
            found = [(GRAM, SPAN - GRAM, *_winnow(words, stop))]
            if lengths is None:
                for size in sorted({int(n) for n in counts[counts < SPAN] if n}):
                    at = first[:-1][counts == size]
                    found.append((size, 0, at, _grams(words, size)[at]))
            for size in lengths or ():
                if len(words) >= size:
                    at = np.flatnonzero(np.arange(len(words) - size + 1) + size <= stop[:len(words) - size + 1])
                    found.append((size, 0, at, _grams(words, size)[at]))
            marks = [defaultdict(list) for _ in range(i, j)]
            raw = part.tobytes() if len(part) else b""
            for size, lead, at, hashes in found:
                for p, h in wanted(at, hashes):
                    k = int(np.searchsorted(first, p, "right")) - 1
                    around = tuple(raw[starts[w]:ends[w]].lower().decode() if first[k] <= w < first[k + 1] else None
                                   for w in range(p - lead, p + size + lead))
                    marks[k][h, lead, size, around].append(p - int(first[k]))
            out += [{"n_words": n, "marks": [
                {"fp": h - (h >> 63 << 64), "lead": lead, "size": size, "words": list(words), "at": at}
                for (h, lead, size, words), at in found.items()]} for n, found in zip(counts.tolist(), marks)]
        release()
        return pa.array(out, type=_ARROW)

    return mark


_ARROW = pa.struct([("n_words", pa.int64()), ("marks", pa.list_(pa.struct([
    ("fp", pa.int64()), ("lead", pa.int32()), ("size", pa.int32()),
    ("words", pa.list_(pa.string())), ("at", pa.list_(pa.int32()))])))])


def _marks(text: Column, slots=None, lengths=None) -> Column:
    return F.arrow_udf(_marker(slots, lengths), MARKS)(text)


def item_fingerprints(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per kept fingerprint of each benchmark text, with the words around it."""
    marked = items.select(F.col(item_id).alias("item_id"), _marks(F.col(text)).alias("m"))
    return marked.select("item_id", F.explode("m.marks").alias("i")).select("item_id", "i.fp", "i.lead", "i.size", "i.words")


def _slots(fingerprints: DataFrame) -> np.ndarray:
    """A bitmap of 2**22 bits, however many fingerprints there are."""
    rows = (fingerprints.select(F.shiftrightunsigned("fp", 64 - SLOT_BITS).alias("slot"))
            .selectExpr("shiftright(slot, 3) AS byte", "shiftleft(1, CAST(slot & 7 AS INT)) AS bit")
            .groupBy("byte").agg(F.bit_or("bit").alias("bits")).collect())
    slots = np.zeros(1 << (SLOT_BITS - 3), dtype=np.uint8)
    for row in rows:
        slots[row["byte"]] = row["bits"]
    return slots


def _spans() -> Column:
    """Where the words shared with the item lie in the document; null if they are too few."""
    same = F.zip_with("d.words", "i.words", lambda a, b: F.coalesce(a == b, F.lit(False)))
    core = ~F.array_contains(F.slice(same, F.col("d.lead") + 1, F.col("d.size")), False)
    stop = lambda side: F.when(F.array_position(side, False) > 0, F.array_position(side, False) - 1).otherwise(F.size(side))
    left = stop(F.reverse(F.slice(same, F.lit(1), F.col("d.lead")))).cast("int")
    right = stop(F.slice(same, F.col("d.lead") + F.col("d.size") + 1, F.col("d.lead"))).cast("int")
    enough = (F.col("d.lead") == 0) | (left + F.col("d.size") + right >= SPAN)
    return F.when(core & enough, F.transform("d.at", lambda at: F.struct(
        (at - left).alias("start"), (at + F.col("d.size") + right).alias("end"))))


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).alias("until"))
    return F.aggregate(F.array_sort(spans), start, lambda done, span: F.struct(
        (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["until"]))).alias("words"),
        F.greatest(done["until"], span["end"]).alias("until")), lambda done: done["words"])


def benchmark_overlap(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words of each document that lie in a passage shared with a benchmark item.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (a hash of
    the text), ``n_words``, ``n_hit``, ``n_items``, ``item_ids`` (sorted as
    strings) and ``contaminated``.  A null or empty text has no words and is
    clean.  Rows repeated under one id are judged each by its own text.
    Benchmark items without an id still mark their words but are not listed.
    """
    spark = docs.sparkSession
    work_root(spark)
    small_batches(spark)
    fingerprints = item_fingerprints(items).checkpoint()
    lengths = tuple(sorted(r["size"] for r in fingerprints.where("lead = 0").select("size").distinct().collect()))
    slots = spark.sparkContext.broadcast(_slots(fingerprints))
    marked = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                         _marks(F.col(text), slots, lengths).alias("m"))
    marked = marked.select("doc_id", "text_key", "m.n_words", "m.marks").checkpoint()
    met = (marked.where(F.size("marks") > 0).select("doc_id", "text_key", F.explode("marks").alias("d"))
           .withColumn("fp", F.col("d.fp"))
           .join(fingerprints.select("fp", "item_id", F.struct("words").alias("i"), F.col("size").alias("item_size")),
                 "fp")
           .where(F.col("d.size") == F.col("item_size")))
    hits = (met.select("doc_id", "text_key", "item_id", _spans().alias("spans")).where("spans is not null")
            .groupBy("doc_id", "text_key")
            .agg(F.array_sort(F.transform(F.collect_set("item_id"), lambda i: i.cast("string"))).alias("item_ids"),
                 _covered(F.flatten(F.collect_set("spans"))).alias("n_hit"))
            .withColumnsRenamed({"doc_id": "hit_id", "text_key": "hit_key"}))
    joined = marked.drop("marks").join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
    none = F.array().cast("array<string>")
    return joined.select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                         F.size(F.coalesce("item_ids", none)).cast("bigint").alias("n_items"),
                         F.coalesce("item_ids", none).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with a benchmark item."""
    bad = (benchmark_overlap(docs, items).where("contaminated")
           .select(F.col("doc_id").alias("_bad_id"), F.col("text_key").alias("_bad_key")).distinct())
    return docs.join(bad, docs["doc_id"].eqNullSafe(F.col("_bad_id")) & (F.xxhash64(docs["text"]) == F.col("_bad_key")), "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Share of every stored document that repeats the stored benchmark."""
    found = benchmark_overlap(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
