"""Nearest neighbours by cosine with vantage-point trees.

The vectors are dealt over shards by a hash of their id, and each shard builds
one tree over its unit vectors.  A node splits its vectors by their distance to
a vantage point; by the triangle inequality a side can be skipped if it lies
farther from the query than the neighbours found so far.  That distance is
multiplied by ``reach``: one keeps the search exact, less skips more.

Queries meet the shards in blocks.  The best of all shards are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
BLOCK_QUERIES = 16_384
LEAF = 64
#: Cosines this close may be equal but for rounding; the exact scores decide.
_MARGIN = 1e-9
_QUERIES_AT_ONCE = 256


def _usable(vector: Column) -> Column:
    """No null, empty or zero vector, and only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, added from left to right, so equal vectors give equal results anywhere."""
    return np.add.accumulate(a * b, axis=1)[:, -1]


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, each id once: of different vectors under one id, the first in order."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(np.float64)
    order = np.lexsort([*vectors.T[::-1], ids])
    order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
    return ids[order], vectors[order]


class VantageTree:
    """A vantage-point tree over unit vectors."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._node(np.arange(len(points)))

    def as_near(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and a point whose cosine is ``least`` or more, as positions."""
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        radius = np.sqrt(np.maximum(0, 2 - 2 * least)) + _MARGIN

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                for k in range(0, len(node), 4096):
                    row, place = np.nonzero(queries[asked] @ self.points[node[k:k + 4096]].T >= least[asked, None])
                    pairs.append((asked[row], node[k:k + 4096][place]))
                return
            vantage, border, inner, outer = node
            away = np.sqrt(np.maximum(0, 2 - 2 * queries[asked] @ self.points[vantage]))
            visit(inner, asked[away - border <= radius[asked]])
            visit(outer, asked[border - away <= radius[asked]])

        visit(self.root, np.arange(len(queries)))
        return tuple(np.concatenate(own) for own in zip(*pairs))

    def _node(self, own: np.ndarray):
        if len(own) <= LEAF:
            return own
        vantage = own[0]
        away = np.sqrt(np.maximum(0, 2 - 2 * self.points[own] @ self.points[vantage]))
        border = np.median(away)
        near = away <= border
        if near.all():
            return own
        return vantage, border, self._node(own[near]), self._node(own[~near])

    def search(self, queries: np.ndarray, count: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``count`` nearest points of each query; -1 where there are fewer."""
        found = np.full((len(queries), count), -1)
        cosines = np.full((len(queries), count), -np.inf)

        def visit(node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if isinstance(node, np.ndarray):
                for k in range(0, len(node), 4096):
                    own = node[k:k + 4096]
                    new = np.concatenate([cosines[asked], queries[asked] @ self.points[own].T], axis=1)
                    at = np.concatenate([found[asked], np.broadcast_to(own, (len(asked), len(own)))], axis=1)
                    best = np.argpartition(-new, count - 1, axis=1)[:, :count]
                    found[asked], cosines[asked] = np.take_along_axis(at, best, 1), np.take_along_axis(new, best, 1)
                return
            vantage, border, inner, outer = node
            away = np.sqrt(np.maximum(0, 2 - 2 * queries[asked] @ self.points[vantage]))

            def open_sides(side: np.ndarray, gap: np.ndarray) -> np.ndarray:
                radius = np.sqrt(np.maximum(0, 2 - 2 * cosines[side].min(axis=1)))
                return side[gap <= radius * reach + 1e-9]

            inside = away <= border
            visit(inner, asked[inside])
            visit(outer, np.concatenate([asked[~inside], open_sides(asked[inside], (border - away)[inside])]))
            visit(inner, open_sides(asked[~inside], (away - border)[~inside]))

        visit(self.root, np.arange(len(queries)))
        return found, cosines


def _search(count: int, reach: float):
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(points) or not len(queries):
            return _FOUND.empty_table()
        ids, vectors = _rows(points)
        asked, asking = _rows(queries)
        # Of equal vectors only the first ids can be among the nearest, one more than asked for: one may be the query.
        distinct, of = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(of, kind="stable")
        starts = np.searchsorted(of[order], np.arange(len(distinct) + 1))
        unit = lambda v: v / np.sqrt(_dots(v, v))[:, None]
        tree, directions = VantageTree(unit(distinct)), unit(asking)
        _, cosines = tree.search(directions, min(count + 1, len(distinct)), reach)
        least = cosines.min(axis=1) - _MARGIN

        def best_of(own: np.ndarray) -> pa.Table:
            # Any number of vectors can be as near as the last one found, and smaller ids come first among them.
            query, entry = tree.as_near(directions[own], least[own])
            query = own[query]
            copies = np.minimum(np.diff(starts)[entry], count + 1)
            query, entry = np.repeat(query, copies), np.repeat(entry, copies)
            at = order[starts[entry] + np.arange(len(entry)) - np.repeat(np.cumsum(copies) - copies, copies)]
            other = ids[at] != asked[query]
            query, at = query[other], at[other]
            a, b = asking[query], vectors[at]
            score = _dots(a, b) / np.sqrt(_dots(a, a) * _dots(b, b))
            best = np.lexsort([ids[at], -score, query])
            first = np.searchsorted(query[best], query[best])
            best = best[np.arange(len(best)) - first < count]
            return pa.table([asked[query[best]], ids[at[best]], score[best]], schema=_FOUND)

        return pa.concat_tables(best_of(np.arange(k, min(k + _QUERIES_AT_ONCE, len(asked)))) for k in range(0, len(asked), _QUERIES_AT_ONCE))

    return search


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 5, reach: float = 1.0,
                       vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest cosine for each query, nearest first: ``query_id, rank, vec_id, score``.

    A vector is no neighbour of its own id, and equal scores go by the smaller id.  Rows
    without id and vectors that are null, empty, zero or not finite take no part.  Only vectors
    of equal length are compared.  Fewer candidates than ``count`` are all returned.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.where(F.col(vec_id).isNotNull() & _usable(F.col(embedding)))
                .select(F.col(vec_id).alias("id"), F.col(embedding).alias("vector"), F.size(embedding).alias("length")))

    points, asked = usable(vectors), usable(queries)
    shards = max(1, -(-points.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = points.withColumn("shard", deal(shards, 1)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", deal(blocks, 2)).withColumn("shard", every(shards))
    key = ["length", "shard", "block"]
    found = points.groupBy(key).cogroup(asked.groupBy(key)).applyInArrow(_search(count, reach), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth stored embedding among all of them."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
