"""The Merkle manifest against a plain recursive tree."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root, and for each leaf its siblings from the lowest level up."""
    nodes, under, siblings = list(leaves), [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for own in run:
                for leaf in under[own]:
                    siblings[leaf] += [nodes[k] for k in run if k != own]
        nodes, under = [h(*[nodes[k] for k in run]) for run in runs], [[leaf for k in run for leaf in under[k]] for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_its_own_address(levels):
    spots = np.concatenate([manifest.addresses(level, np.arange(16 ** level), levels) for level in range(levels)])
    assert sorted(spots.tolist()) == list(range(len(spots)))


def test_lower_subtrees_lie_together():
    for top in range(16):
        leaves = manifest.addresses(3, np.arange(16) + 16 * top, 4)
        assert np.diff(leaves).tolist() == [1] * 15


@pytest.mark.parametrize("height", [1, 3])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, height):
    monkeypatch.setattr(manifest, "BLOCK", 16 ** height)  # low blocks need several tiers for few rows
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "é": 257, "hot": 700}
    rows = [(s, k, h(str(s), str(k)), None) for s, n in sizes.items() for k in range(n)]
    rows += [("a", 3, h("a", "3"), None), ("a", None, h("x"), h("y")), *[(f"s{k}", k, h(str(k)), None) for k in range(40)]]
    got = manifest.proved_rows(spark.createDataFrame(rows, "tree string, key bigint, leaf string, claim string"), str(tmp_path / "m")).collect()
    order = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[0] == s), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for s in order}
    trees = {s: plain_tree([r[2] for r in own[s]]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    want = sorted((str(r[1]), r[2], trees[s][0], root, h(*trees[s][1][k], *above[at])) for at, s in enumerate(order) for k, r in enumerate(own[s]))
    assert sorted((str(r.key), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == want
    assert [r.leaf for r in got if r.folded_root != root] == [h("x")]


def test_row_digest_marks_nulls_and_lengths(spark):
    row = spark.sql("SELECT 12L a, CAST(NULL AS STRING) b, 'é' c, '' d").select(manifest.row_digest(*map(F.col, "abcd"))).first()
    assert row[0] == h("2:12-2:é0:")


def test_documents_with_odd_rows(spark, tmp_path):
    # a lower-cased text is claimed for ids 6 and 12, of which 12 has no text
    docs = [(6, "Some TEXT", "en", "s", 9), (6, "Some TEXT", "en", "s", 9), (12, None, None, None, None), (None, "", "en", "s", 0), (17, "LOW", "en", "t", 3)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(docs, schema).withColumn("leaf", F.lit("clash")).write.parquet(str(tmp_path / "documents.parquet"))
    got = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1
    assert all(r.verified == (r.doc_id != 6) for r in got)
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert manifest.document_manifest(spark, str(tmp_path / "none")).count() == 0
