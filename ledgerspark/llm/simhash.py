"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of the word-shingle hashes, set where
more than half of a document's shingles set it.  Fingerprints of 64 bits that
differ in at most two bits differ in at most two of their eight bytes, so such
a pair shares at least six bytes at the same positions.  The index holds every
fingerprint under each choice of six byte positions; a pair reaches six shared
bytes exactly if it meets in one of these lists.  Members of a list can only
differ in the two bytes left out, so a list never holds more than 65,536
fingerprints, however many documents there are.  The bits of the pairs that
meet are then compared.

Equal fingerprints are one entry of the index, whatever the number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.texts import small_batches
from ledgerspark.session import work_root

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
_BLOCK = 1 << 16


def _fingerprint(text: bytes | None, size: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) <= size else map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[k:k + _BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of each text; zero for null texts and texts without words."""

    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in column], type=pa.int64())

    return F.arrow_udf(fingerprints, "bigint")(text.cast("binary"))


def _near(members: np.ndarray, most_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all members within ``most_bits`` of one another, directly or over others."""
    members = np.sort(members.view(np.uint64))
    free = int(np.bitwise_or.reduce(members ^ members[0]))
    free = [1 << k for k in range(64) if free >> k & 1]
    roots = np.arange(len(members))
    pairs = []
    for bits in range(1, most_bits + 1):
        for flips in combinations(free, bits):
            other = members ^ np.uint64(sum(flips))
            at = np.minimum(np.searchsorted(members, other), len(members) - 1)
            here = np.flatnonzero((members[at] == other) & (at < roots))
            pairs.append(np.stack([here, at[here]]))
    left, right = np.concatenate(pairs, axis=1)
    low = roots.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, left, low[right])
        np.minimum.at(low, right, low[left])
        low = low[low]
        if (low == before).all():
            break
    signed = members.view(np.int64)
    moved = np.flatnonzero(low != roots)
    return zip(signed[moved].tolist(), signed[low[moved]].tolist())


def near_links(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct values of the column ``fingerprint``.

    Every pair of fingerprints that differ in at most ``most_bits`` bits is
    joined by the links, if not directly then over other such pairs.
    """
    masks = [sum(255 << 8 * k for k in kept) for kept in combinations(range(8), 8 - most_bits)]
    masks = [m - (m >> 63 << 64) for m in masks]
    postings = fingerprints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("positions", "shared"))
    lists = (postings.groupBy("positions", "shared").agg(F.collect_list("fingerprint").alias("members"))
             .where("size(members) > 1").select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            left, right = values[bounds[:-1]], values[bounds[:-1] + 1]
            two = np.diff(bounds) == 2
            near = two & (np.bitwise_count((left ^ right).view(np.uint64)) <= most_bits)
            links = [*zip(left[near].tolist(), right[near].tolist())]
            for k in np.flatnonzero(~two):
                links += _near(values[bounds[k]:bounds[k + 1]].copy(), most_bits)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], type=pa.int64()) for i in (0, 1)], names=["a", "b"])

    return lists.mapInArrow(link, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id``, ``text_key`` (a hash of the text) and ``root`` of every row of ``docs``.

    ``component_id`` is the smallest id among all documents that can be
    reached over pairs of near fingerprints, the document itself included.
    Texts without words have fingerprint zero and are linked like any other.
    A row without an id takes part and belongs to its group; a group without
    any id has a null ``component_id``; ``root``, a fingerprint, tells such groups apart.
    """
    work_root(docs.sparkSession)
    small_batches(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), simhash(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(near_links(classes, most_bits)).withColumnRenamed("node", "fingerprint")
    joined = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = joined.join(lowest, "root").select("fingerprint", "component_id", "root")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_key", "root")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id.

    Of rows repeated under that id, one stays.  A row without an id stays only
    if its group has no id at all.
    """
    rows = simhash_groups(docs).groupBy("root", "doc_id", "text_key").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "copies")).alias("first")
    kept = (rows.groupBy("root").agg(first)
            .select(F.col("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key"), F.col("first.copies").alias("_copies"))
            .checkpoint())
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    once = docs.join(kept.where("_copies = 1"), same, "left_semi")
    repeated = docs.join(kept.where("_copies > 1"), same).dropDuplicates(["_id", "_key"]).select(*[docs[c] for c in docs.columns])
    return once.unionByName(repeated)


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    groups = simhash_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
