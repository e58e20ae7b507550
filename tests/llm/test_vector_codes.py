"""Vector codes against a plain loop over all rows."""

from hashlib import sha256

import numpy as np
import pytest

from ledgerspark.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def plain_codes(rows, positions=4, entries=256, rounds=4):
    """Codes, errors and codebooks with Python's integers."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[1]))
    whole = np.array([[int(np.floor(1024 * float(np.float32(x)))) for x in r[1]] for r in rows], dtype=object)
    parts = np.split(whole, positions, axis=1)
    books = [p[:entries].copy() for p in parts]

    def assigned():
        found = []
        for part, book in zip(parts, books):
            distances = np.array([((part - entry) ** 2).sum(axis=1) for entry in book]).T
            best = [min(range(len(book)), key=lambda k: (d[k], k)) for d in distances]
            found.append([(k, int(d[k])) for k, d in zip(best, distances)])
        return found

    for _ in range(rounds):
        for part, book, own in zip(parts, books, assigned()):
            for k in {k for k, _ in own}:
                members = [v for v, (e, _) in zip(part, own) if e == k]
                book[k] = [sum(c) // len(members) for c in zip(*members)]
    out = [(r[0], "".join(f"{own[i][0]:02x}" for own in found), sum(own[i][1] for own in found), r[2]) for found in [assigned()] for i, r in enumerate(rows)]
    return out, sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def check(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    got = vector_codes.embedding_codes(spark, str(folder)).collect()
    want, digest = plain_codes(rows)
    labels = {}
    for _, _, error, label in want:
        labels[label] = labels.get(label, 0) + error
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got) == sorted((k, c, e, labels[label]) for k, c, e, label in want)
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_codes_equal_a_plain_loop(spark, tmp_path):
    numbers = np.random.default_rng(2)
    rows = [(int(k), [float(x) for x in v], int(k) % 3 or None, "clash") for k, v in zip(numbers.permutation(1500), numbers.normal(size=(1500, 8)).astype(np.float32))]
    hot = [(2000 + k, rows[0][1], 1, "") for k in range(700)]  # a third of all vectors are copies
    odd = [(5000, None, 1, ""), (5001, [None] * 8, 1, ""), (5002, [float("nan")] * 8, None, ""), (5003, [float("-inf")] * 8, 2, ""), (5004, [0.0] * 8, None, ""), rows[1], rows[1]]
    check(spark, rows + hot + odd, tmp_path)


@pytest.mark.parametrize("vectors", [[[1.0, -1.0, 0.5, 0.0]], [[1e6, -3e5, 0.0, 7.0], [1e6, 1.0, 0.0, -7.0], [2.0, 2.0, 2.0, 2.0]], [[float(k % 2)] * 4 for k in range(300)]])
def test_few_large_and_tied_vectors(spark, tmp_path, vectors):
    check(spark, [(k, v, 1, "") for k, v in enumerate(vectors)], tmp_path)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, "")], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, str(tmp_path)).count() == 0


def test_parts_that_keep_their_entry_stay(spark):
    codebook = np.array([[0], [100]])
    members = (0, 0, np.zeros((3, 2), np.int64), np.array([[1], [99], [2]]), np.zeros(3, np.int64))
    judged = list(vector_codes._judged(iter([(7, members)]), np.array([codebook])))
    assert sorted((stays, entry, parts.ravel().tolist()) for _, stays, (_, entry, _, parts, _) in judged) == [(False, 1, [99]), (True, 0, [1, 2])]
