"""Decontamination, near duplicates and nearest neighbours against brute force on small rows."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerspark.llm import decontaminate, nearest, simhash

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def prose(seed, count, vocabulary=300):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(count)]


def documents(spark, texts):
    """Rows whose other columns clash with names that the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", "y") for k, t in texts], "doc_id bigint, text string, fingerprint string, n_hit string")


@pytest.fixture
def passages():
    items = [(1, " ".join(prose(1, 30))), (2, " ".join(prose(1, 30)[5:25])), (3, "Short Item Here"), (4, None), (5, "..."), (6, "Ünï")]
    plain = prose(9, 400)
    docs = [(1, " ".join(plain)), (2, " ".join(plain[:50] + prose(1, 30) + plain[50:])), (3, None), (4, ""),
            (5, " ".join(plain[:30] + prose(1, 30)[3:12] + plain[30:])), (6, "A short,item HERE; a short item-here"), (7, "ünï"), (7, "Ünï"),
            (None, ", ".join(prose(1, 30)[8:18]).upper()), (2, "nothing"), (9, " ".join(plain * 40 + prose(1, 30)[:10]))]
    return items, docs + docs[:2]


def expected_overlap(text, items):
    words, hit, found = WORDS.findall(lower(text)), set(), set()
    for item, own in items:
        own = WORDS.findall(lower(own))
        windows = {tuple(own[k:k + 10]) for k in range(max(1, len(own) - 9))} if own else set()
        for window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(map(str, found))


def test_overlap_matches_brute_force(spark, passages):
    items, docs = passages
    got = decontaminate.benchmark_overlap(documents(spark, docs), spark.createDataFrame(items, "item_id bigint, text string"))
    key = lambda row: str(row)
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got.collect()), key=key) == sorted(
        ((k, *expected_overlap(t, items)) for k, t in docs), key=key)


def test_overlap_of_empty_tables(spark):
    docs, items = documents(spark, []), spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.benchmark_overlap(docs, items).count() == 0
    some = decontaminate.without_benchmark(documents(spark, [(1, "a b"), (None, None)]), items)
    assert some.count() == 2 and some.columns == docs.columns


def expected_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(spark):
    base = prose(4, 600)
    texts = [(k, " ".join(base[:k * 7] + ["changed"] + base[k * 7 + 1:])) for k in range(60)]
    texts += [(100 + k, " ".join(prose(k, 40))) for k in range(40)] + [(200, None), (201, " \n"), (202, "one"), (202, "one"), (None, "one")]
    prints = [expected_print(t) for _, t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    lowest = {g: min((k for (k, _), h in zip(texts, group) if h == g and k is not None), default=None) for g in group}
    docs = documents(spark, texts)
    got = simhash.simhash_groups(docs).collect()
    signed = lambda v: v - (v >> 63 << 64)
    assert sorted(map(str, ((r.doc_id, r.fingerprint, r.component_id) for r in got))) == sorted(
        map(str, ((k, signed(p), lowest[g]) for (k, _), p, g in zip(texts, prints, group))))
    assert len({r.component_id for r in got}) < len(texts) - 20
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_large_group_of_close_fingerprints(spark):
    pick = random.Random(2)
    values = {sum(1 << b for b in pick.sample(range(16), pick.randrange(4))) for _ in range(900)} | {31 << 40, 7 << 50}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    root = {v: v for v in values}
    def top(v):
        return v if root[v] == v else top(root[v])
    for a, b in links.collect():
        root[top(a)] = top(b)
    for a in values:
        for b in values:
            assert (a ^ b).bit_count() > 2 or top(a) == top(b)
    assert len({top(v) for v in values}) == 3


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(700, 12)).astype(np.float32)
    vectors[300:500] = vectors[7]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 12, 1), (902, [float("nan")] * 12, 1), (903, [None] * 12, 1), (None, [1.0] * 12, 1), (904, [], 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank int")
    got = nearest.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()
    wide = vectors.astype(float)
    unit = wide / np.linalg.norm(wide, axis=1)[:, None]
    for query in range(0, 700, 50):
        score = np.round(unit @ unit[query], 12)
        best = [k for k in np.lexsort([np.arange(700), -score]) if k != query][:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[1] for r in own] == best and np.allclose([r[2] for r in own], score[best])
    assert len(got) == 14 * 5
    assert nearest.nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest.nearest_neighbours(df.where("vec_id < 3"), df.where("vec_id = 0")).count() == 2


@pytest.mark.parametrize("kind", ["binary", "scaled", "opposite"])
def test_tied_neighbours_go_by_the_smaller_id(spark, kind):
    numbers = np.random.default_rng(8)
    vectors = {"binary": numbers.integers(0, 2, (1500, 6)), "scaled": np.outer(2.0 ** numbers.integers(-9, 9, 700), [3, 4, 0, 0]),
               "opposite": np.array([[1, 1]] * 3 + [[-1, -1]] * 9)}[kind].astype(float)
    df = spark.createDataFrame([(int(k), v) for k, v in zip(numbers.permutation(len(vectors)), vectors.tolist())], "vec_id bigint, embedding array<float>")
    got = {}
    for r in nearest.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    rows = {r.vec_id: np.array(r.embedding) for r in df.collect() if any(r.embedding)}
    cosine = lambda a, b: round(float(a @ b / np.sqrt((a @ a) * (b @ b))), 12)
    for query, found in got.items():
        want = sorted((k for k in rows if k != query), key=lambda k: (-cosine(rows[query], rows[k]), k))[:5]
        assert [found[k] for k in sorted(found)] == want
    assert set(got) == {k for k in rows if k % 50 == 0}


def test_shorter_reach_keeps_most_neighbours():
    points = np.random.default_rng(1).normal(size=(3000, 6))
    points /= np.linalg.norm(points, axis=1)[:, None]
    tree = nearest.VantageTree(points)
    exact, _ = tree.search(points[:50], 5, 1.0)
    brute = np.argsort(-points[:50] @ points.T, axis=1)[:, :5]
    loose, _ = tree.search(points[:50], 5, 0.7)
    share = lambda found: np.mean([len(set(a) & set(b)) / 5 for a, b in zip(found, brute)])
    assert share(exact) == 1 and share(loose) >= 0.9
