"""A Merkle manifest: digests that prove which rows a data set holds.

Rows are the leaves of one tree per group, 16 nodes to a parent, and the groups'
roots are the leaves of a tree that ends in the root of the data set.  A row is
proved by the siblings on its way up: they fold with its digest to the root.

Trees are stored in aligned blocks of 4,096 leaves, each with all nodes above
them, and the blocks' roots are the leaves of the next tier of blocks.  Within a
block the nodes have a van Emde Boas order: a subtree is cut at half its height,
the upper part comes first, then the lower parts, each laid out in the same way.
So a way from leaf to root touches few places at any size of page, and where a
node lies is found by arithmetic alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import small_batches
from ledgerspark.operators.ranking import row_numbers
from ledgerspark.session import work_root

ARITY = 16
HEIGHT = 3
BLOCK = ARITY ** HEIGHT
_RUN = 64 * ARITY  # digests are hashed as 64 hex digits


# --------------------------------------------------------------------- blocks

def addresses(level: int, places: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``places`` of ``level`` (0: the root) lie in the order of a tree with so many levels."""
    if levels == 1:
        return np.zeros_like(places)
    upper = levels // 2
    if level < upper:
        return addresses(level, places, upper)
    size = lambda n: (ARITY ** n - 1) // (ARITY - 1)
    below = ARITY ** (level - upper)
    return size(upper) + places // below * size(levels - upper) + addresses(level - upper, places % below, levels - upper)


def stored_tree(leaves: np.ndarray, levels: int) -> np.ndarray:
    """All nodes over ``leaves`` (rows of 32 bytes) in their order, up to the last that is used."""
    counts = [len(leaves)]
    while len(counts) < levels:
        counts.append(-(-counts[-1] // ARITY))
    spots = [addresses(level, np.arange(n), levels) for level, n in enumerate(reversed(counts))]
    nodes = np.zeros((1 + max(int(s.max()) for s in spots), 32), dtype=np.uint8)
    nodes[spots[-1]] = leaves
    for level in range(levels - 2, -1, -1):
        below = nodes[spots[level + 1]].tobytes().hex().encode()
        parents = b"".join(sha256(below[k:k + _RUN]).digest() for k in range(0, len(below), _RUN))
        nodes[spots[level]] = np.frombuffer(parents, np.uint8).reshape(-1, 32)
    return nodes


def ways_up(nodes: np.ndarray, leaves: int, levels: int) -> Iterator[list[tuple[bytes, bytes]]]:
    """For each leaf of a stored tree, the siblings before and after its way up, from its own level on."""
    rows, count = [], leaves
    for level in range(levels - 1, 0, -1):
        rows.append(nodes[addresses(level, np.arange(count), levels)].tobytes().hex().encode())
        count = -(-count // ARITY)
    for place in range(leaves):
        way = []
        for row in rows:
            start, end = place // ARITY * _RUN, place * 64
            way.append((row[start:end], row[end + 64:start + _RUN]))
            place //= ARITY
        yield way


def folded(leaf: bytes, way: list[tuple[bytes, bytes]]) -> str:
    """The root that a leaf (32 bytes) and the siblings on its way lead to."""
    return reduce(lambda node, row: sha256(row[0] + node.encode() + row[1]).hexdigest(), way, leaf.hex())


# ---------------------------------------------------------------------- tiers

_WAY = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes``: tree, place (from 0), digest, key and claim."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels, stored, roots = [], [], []
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows")):
                leaves = np.frombuffer(b"".join(rows.values.field("digest").to_pylist()), np.uint8).reshape(-1, 32)
                high = 1
                while ARITY ** (high - 1) < (BLOCK if block else len(leaves)):  # the last block is as high as those before it
                    high += 1
                tree = stored_tree(leaves, high)
                levels.append(high)
                stored.append(tree.tobytes())
                roots.append(tree[0].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(levels, pa.int32()), pa.array(stored, pa.binary()), pa.array(roots, pa.binary())],
                                             names=[*batch.schema.names, "levels", "nodes", "root"])

    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).repartition(parts, "tree", "block").groupBy("tree", "block")
               .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "key", "claim"))).alias("rows")))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in grouped.schema)
    return grouped.mapInArrow(build, f"{fields}, levels int, nodes binary, root binary")


def _tiers(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Write tier upon tier of blocks until every tree ends in one block."""
    tiers: list[DataFrame] = []
    while not tiers or not tiers[-1].where("block > 0").isEmpty():
        own = f"{path}-{len(tiers)}"
        _blocks(nodes).write.parquet(own)
        tiers.append(nodes.sparkSession.read.parquet(own))
        nodes = tiers[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("digest"),
                                 *[F.lit(None).cast(nodes.schema[c].dataType).alias(c) for c in ("key", "claim")])
    return tiers


def _with_ways(tier: DataFrame, ways: DataFrame) -> DataFrame:
    ways = ways.withColumnsRenamed({"tree": "_tree", "place": "_place"})
    joined = tier.join(ways, tier["tree"].eqNullSafe(ways["_tree"]) & (tier["block"] == ways["_place"]))
    return joined.select("tree", "block", "rows", "levels", "nodes", "way", "top")


def _each_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, pa.Array, list[list[tuple[bytes, bytes]]]]]:
    """Blocks one by one: their batch and row, their leaves, and each leaf's way up to the root of the data set."""
    for batch in batches:
        for row in range(len(batch)):
            leaves, above = batch.column("rows")[row].values, [(s["before"], s["after"]) for s in batch.column("way")[row].as_py()]
            nodes = np.frombuffer(batch.column("nodes")[row].as_py(), np.uint8).reshape(-1, 32)
            yield batch, row, leaves, [way + above for way in ways_up(nodes, len(leaves), batch.column("levels")[row].as_py())]


def _ways_below(tier: DataFrame, ways: DataFrame) -> DataFrame:
    """The ways of a tier's leaves, which are the roots of the blocks below it."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, leaves, own in _each_leaf(batches):
            same = pa.array([row] * len(leaves))
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree").take(same), leaves.field("place"), pa.array([[{"before": b, "after": a} for b, a in way] for way in own], _WAY),
                 batch.column("top").take(same)], names=["tree", "place", "way", "top"])

    kind = tier.schema["tree"].dataType.simpleString()
    return _with_ways(tier, ways).mapInArrow(spread, f"tree {kind}, place bigint, way array<struct<before binary, after binary>>, top binary")


def _proved(tier: DataFrame, ways: DataFrame) -> DataFrame:
    """Every row of the lowest tier with its proof and what its claim folds to."""
    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, leaves, own in _each_leaf(batches):
            digests, claims = leaves.field("digest").to_pylist(), leaves.field("claim").to_pylist()
            proofs = [b"".join([part for pair in way for part in pair]) for way in own]
            yield pa.RecordBatch.from_arrays(
                [leaves.field("key"), pa.array([d.hex() for d in digests]), pa.array([batch.column("top")[row].as_py().hex()] * len(leaves)),
                 pa.array([sha256(p).hexdigest() for p in proofs]), pa.array([folded(c or d, way) for c, d, way in zip(claims, digests, own)])],
                names=["key", "leaf", "subroot", "proof_sha256", "folded_root"])

    parts = int(tier.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = tier.select("rows.key").schema["key"].dataType.elementType.simpleString()
    return (_with_ways(tier, ways).repartition(parts, "tree", "block")
            .mapInArrow(prove, f"key {kind}, leaf string, subroot string, proof_sha256 string, folded_root string"))


# ----------------------------------------------------------------- data frames

def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row, in hex: each value follows its length in bytes and a colon; a null is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proved_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write the manifest of ``rows`` to ``path`` and check a claim about each row against it.

    ``rows`` has the columns ``tree`` (the group), ``key`` (the order in it), ``leaf``
    (the row's digest in hex) and ``claim`` (the digest to be checked, or null for
    ``leaf``).  Rows with equal keys are ordered by their digests, and null keys come
    first.  Returns per row ``key``, ``leaf``, ``subroot`` of its group, ``root``,
    ``proof_sha256`` (the digest of its siblings, from the lowest) and ``folded_root``.
    An empty table has no root and gives no rows.
    """
    small_batches(rows.sparkSession)
    numbered = row_numbers(rows, ["tree"], ["key", "leaf", "claim"], "place")
    groups = _tiers(numbered.select("tree", (F.col("place") - 1).alias("place"), F.unhex("leaf").alias("digest"), "key",
                                    F.unhex("claim").alias("claim")), f"{path}/groups")
    tops = row_numbers(groups[-1].select(F.lit(0).alias("all"), "tree", "root"), ["all"], ["tree"], "place").withColumn("place", F.col("place") - 1)
    whole = _tiers(tops.select(F.lit(0).alias("tree"), "place", F.col("root").alias("digest"), F.lit(None).cast("int").alias("key"),
                               F.lit(None).cast("binary").alias("claim")), f"{path}/whole")
    ways = whole[-1].select("tree", F.lit(0).cast("bigint").alias("place"),
                            F.array().cast("array<struct<before binary, after binary>>").alias("way"), F.lit(b"").alias("top"))
    for tier in reversed(whole):
        ways = _ways_below(tier, ways)
    ways = tops.join(ways.select("place", "way"), "place").select("tree", F.lit(0).cast("bigint").alias("place"), "way", F.col("root").alias("top"))
    for tier in reversed(groups[1:]):
        ways = _ways_below(tier, ways)
    root = whole[-1].select(F.lower(F.hex("root"))).first()
    return _proved(groups[0], ways).select("key", "leaf", "subroot", F.lit(root and root[0]).cast("string").alias("root"), "proof_sha256", "folded_root")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of all stored documents by source, and whether it notices lower-cased texts in a fifth of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), digest(F.col("text")).alias("leaf"),
                       F.when(tampered, digest(lower)).alias("claim"))
    proved = proved_rows(rows, f"{work_root(spark)}/manifest-{uuid.uuid4().hex}")
    return proved.withColumnRenamed("key", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
