"""Short codes for vectors: each part of a vector is named by the nearest entry of a codebook.

The codebooks are fitted by Lloyd's method with resident members.  Every part of a
vector lives with the owner of its entry, a partition chosen by part position, entry
and a salt; entries with many members have many salts, so no owner grows with a
popular entry.  In each round the owners average their members, and only parts that
are now nearer to another entry move to its owner in the next shuffle.  All figures
are integers, so results don't depend on the order of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import work_root

POSITIONS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

_ROWS_AT_ONCE = 1 << 14
_EXACT = 1 << 21  # 500 squares of twice that add up exactly in double precision
_LARGEST = 1 << 40

#: Members of one entry: part position, entry, row keys (two integers each), parts, and squared distances to the entry.
Members = tuple[int, int, np.ndarray, np.ndarray, np.ndarray]


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the lowest of equals) and squared distance of each part; all values are integers."""
    if max(np.abs(parts).max(initial=0), np.abs(codebook).max(initial=0)) < _EXACT:
        a, b = parts.astype(np.float64), codebook.astype(np.float64)
        distances = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    else:
        distances = np.stack([((parts.astype(object) - entry) ** 2).sum(1) for entry in codebook.astype(object)], axis=1)
    best = distances.argmin(axis=1)
    found = distances[np.arange(len(parts)), best]
    return best, np.minimum(found, np.iinfo(np.int64).max).astype(np.int64) if found.dtype == object else found.astype(np.int64)


def _same(key: int) -> int:
    return key


class _Owners:
    """Which partition key a part goes to: position, entry and as many salts as its members need."""

    def __init__(self, counts: dict[tuple[int, int], int], partitions: int):
        fair = max(sum(counts.values()) / partitions, 1)
        self.salts = {owner: int(-(-many // fair)) for owner, many in counts.items()}

    def split(self, members: Members) -> Iterator[tuple[int, Members]]:
        position, entry, keys, parts, errors = members
        salts = self.salts.get((position, entry), 1)
        salt = keys[:, 1] % salts
        for own in np.unique(salt).tolist():
            rows = salt == own
            yield hash((position, entry, own)) & 0x7FFFFFFF, (position, entry, keys[rows], parts[rows], errors[rows])


def _judged(blocks: Iterator[tuple[int, Members]], codebooks: np.ndarray) -> Iterator[tuple[int, bool, Members]]:
    """Members by their nearest entry; those that keep their entry keep their owner's key, the others are marked."""
    waiting: dict[int, list[tuple[int, Members]]] = defaultdict(list)

    def judge(position: int) -> Iterator[tuple[int, bool, Members]]:
        own = waiting.pop(position)
        sizes = [len(m[2]) for _, m in own]
        owner, before = (np.repeat(values, sizes) for values in ([k for k, _ in own], [m[1] for _, m in own]))
        keys, parts = np.concatenate([m[2] for _, m in own]), np.concatenate([m[3] for _, m in own])
        best, errors = nearest(parts, codebooks[position])
        order = np.lexsort([np.where(best == before, owner, -1), best])
        place = np.where(best == before, owner, -1)[order]
        cuts = np.flatnonzero((np.diff(best[order]) != 0) | (np.diff(place) != 0)) + 1
        for rows in np.split(order, cuts):
            entry, stays = int(best[rows[0]]), bool(best[rows[0]] == before[rows[0]])
            yield int(owner[rows[0]]), stays, (position, entry, keys[rows], parts[rows], errors[rows])

    for key, members in blocks:
        waiting[members[0]].append((key, members))
        if sum(len(m[2]) for _, m in waiting[members[0]]) >= _ROWS_AT_ONCE:
            yield from judge(members[0])
    for position in list(waiting):
        yield from judge(position)


def _totals(resident: RDD) -> dict[tuple[int, int], tuple[int, np.ndarray]]:
    """Members and sum of parts of every entry; salts are added up, so at most one row an entry reaches the driver."""
    def sums(blocks: Iterator[tuple[int, Members]]) -> Iterator[tuple[tuple[int, int], tuple[int, np.ndarray]]]:
        own: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
        for _, (position, entry, keys, parts, _) in blocks:
            many, total = own.get((position, entry), (0, 0))
            own[position, entry] = many + len(keys), total + parts.sum(axis=0, dtype=np.int64).astype(object)
        yield from own.items()

    return resident.mapPartitions(sums).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).collectAsMap()


def fitted_codes(blocks: RDD, codebooks: np.ndarray, rounds: int, partitions: int) -> tuple[RDD, np.ndarray]:
    """Members of the final entries, and the final codebooks.

    ``blocks`` holds (key, members) of any entries, and ``codebooks`` the first entries by position.
    A lost executor's members are computed again from the shuffles before.
    """
    context = blocks.context

    def judged(members: RDD, books: np.ndarray) -> RDD:
        shared = context.broadcast(books)
        return members.mapPartitions(lambda own: _judged(own, shared.value), True).persist(StorageLevel.DISK_ONLY)

    def moved(members: RDD, counts: dict[tuple[int, int], int]) -> RDD:
        owners = _Owners(counts, partitions)
        return members.flatMap(lambda m: owners.split(m[2])).partitionBy(partitions, _same)

    first = judged(blocks, codebooks)
    sizes = first.map(lambda m: (m[2][:2], len(m[2][2]))).reduceByKey(lambda a, b: a + b).collectAsMap()
    resident, last = moved(first, sizes), first
    for turn in range(rounds):
        totals = _totals(resident)
        codebooks = codebooks.copy()
        for (position, entry), (many, total) in totals.items():
            codebooks[position, entry] = total // many
        now = judged(resident, codebooks)
        if turn < rounds - 1:
            staying = now.filter(lambda m: m[1]).mapPartitions(lambda own: ((m[0], m[2]) for m in own), True)
            resident = staying.union(moved(now.filter(lambda m: not m[1]), {own: many for own, (many, _) in totals.items()}))
        last = now
    return last.map(lambda m: m[2]), codebooks


def _usable(vector: str) -> F.Column:
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _integers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * vectors.astype(np.float64)), -_LARGEST, _LARGEST).astype(np.int64)


def _small(parts: np.ndarray) -> np.ndarray:
    """The same values in the fewest bytes."""
    return parts.astype(np.result_type(np.min_scalar_type(min(parts.min(initial=0), -1)), np.min_scalar_type(parts.max(initial=0))))


def compressed(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", positions: int = POSITIONS, entries: int = ENTRIES,
               rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``row`` (a hash of the vector), ``code`` and ``error`` of each different row, and the final codebooks.

    Components become integers, ``floor(1024 * x)``; those beyond 2**40 count as that much.
    The codebooks start with the vectors of the smallest keys, smaller vectors first where
    keys are equal.  Vectors that are null, hold null or non-finite components or differ in
    length from the first take no part.  Repeated rows all count in the averages.
    ``code`` has two hex digits a position, ``error`` is the squared distance to the entries.
    """
    spark = vectors.sparkSession
    rows = vectors.where(_usable(vector)).select(F.col(key).alias("key"), F.xxhash64(vector).alias("row"), F.col(vector).alias("vector"))
    seeds = [r.vector for r in rows.orderBy("key", "vector").limit(entries).select("vector").collect()]
    width = len(seeds[0]) if seeds else 0
    if width % positions:
        raise ValueError(f"vectors of {width} components can't be cut into {positions} equal parts")
    seeds = [v for v in seeds if len(v) == width]
    seeds = _integers(np.array(seeds, dtype=np.float64).reshape(len(seeds), width))
    size = width // positions
    codebooks = np.stack([seeds[:, k * size:(k + 1) * size] for k in range(positions)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _small(_integers(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)))
            keys = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "row")])
            yield pa.RecordBatch.from_arrays([pa.array([keys.tobytes()]), pa.array([parts.tobytes()]), pa.array([parts.dtype.str])], names=["keys", "parts", "kind"])

    def members(row) -> Iterator[tuple[int, Members]]:
        keys = np.frombuffer(row.keys, np.int64).reshape(-1, 2)
        parts = np.frombuffer(row.parts, row.kind).reshape(-1, width)
        for k in range(positions):
            yield 0, (k, -1, keys, parts[:, k * size:(k + 1) * size], np.zeros(len(keys), np.int64))

    schema = "position int, entry int, keys binary, errors binary"
    if not width:
        coded = spark.createDataFrame([], schema)
    else:
        blocks = rows.where(F.size("vector") == width).mapInArrow(cut, "keys binary, parts binary, kind string").rdd.flatMap(members)
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), blocks.getNumPartitions())
        final, codebooks = fitted_codes(blocks, codebooks, rounds, partitions)
        coded = spark.createDataFrame(final.map(lambda m: (m[0], m[1], m[2].tobytes(), m[4].tobytes())), schema)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("keys").to_pylist()), np.int64).reshape(-1, 2)
            errors = np.frombuffer(b"".join(batch.column("errors").to_pylist()), np.int64)
            sizes = [len(e.as_py()) // 8 for e in batch.column("errors")]
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), *[pa.array(np.repeat(batch.column(c).to_numpy(), sizes)) for c in ("position", "entry")],
                                              pa.array(errors)], names=["key", "row", "position", "entry", "error"])

    found = F.array_sort(F.collect_set(F.struct("position", "entry", "error")))  # copies of a row have equal codes
    named = F.array_join(F.transform("own", lambda x: F.lpad(F.lower(F.hex(x["entry"])), 2, "0")), "")
    total = F.aggregate("own", F.lit(0).cast("bigint"), lambda a, x: F.try_add(a, x["error"]))
    return (coded.mapInArrow(spread, "key bigint, row bigint, position int, entry int, error bigint")
            .groupBy("key", "row").agg(found.alias("own")).select(F.col("key").alias(key), "row", named.alias("code"), total.alias("error"))), codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every stored embedding, with the errors of each label added up."""
    work_root(spark)
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    codes, codebooks = compressed(vectors)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = vectors.where(_usable("embedding")).select("vec_id", F.xxhash64("embedding").alias("row"), "label")
    coded = labels.join(codes, ["vec_id", "row"]).drop("row").checkpoint()
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(sums, coded["label"].eqNullSafe(sums["_label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
