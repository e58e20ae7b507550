"""Token packing: equal to the tokenizers library, gapless and close to the least number of sequences."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm import packing
from ledgerspark.llm.texts import text_bytes

ODD = ["", " ", "a   b", "x \n y", "aaaa aaa", "it's I'LL", "é 日本 １２ 🙂 Élan!!! NAÏVE?; banana's", "\n\n", "<|endoftext|> !",
       "tab\tand\x85more", None, "a b " * 3000, "A.\n\nB \r\n c", "word," * 1023]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_units_get_the_ids_of_whole_texts(definition):
    library, units = Tokenizer.from_str(definition), packing.UnitIds(definition)
    letters = [*" \n\t'sreabZ19.,!-é×ß÷ñ  ́日🙂\x1c\x85…«", "'s", "'re", " ", "  ", "<|endoftext|>"]
    choice = random.Random(3)
    texts = ["".join(choice.choices(letters, k=choice.randrange(25))) for _ in range(5000)]
    got = units.encode_texts(*text_bytes(pa.array(texts)))
    assert [ids.tolist() for ids in got] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def check(rows, length):
    """Every sequence is gapless and no longer than ``length``; returns how many there are."""
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= length
    return len(ends)


def test_documents_come_back_from_the_sequences(spark, definition, tmp_path):
    docs = spark.createDataFrame([(k if k != 3 else None, t, "clash") for k, t in enumerate(ODD + ODD[:3])],
                                 "doc_id bigint, text string, ids string")
    packing.pieces(docs, definition).write.parquet(str(tmp_path / "pieces"))
    placed = packing.packed(spark.read.parquet(str(tmp_path / "pieces")))
    rows = placed.collect()
    check(rows, packing.LENGTH)
    library = Tokenizer.from_str(definition)
    want = {k if k != 3 else None: library.encode(t or "", add_special_tokens=False).ids + [2] for k, t in enumerate(ODD + ODD[:3])}
    whole = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in packing.sequences(placed).collect()}
    for doc_id, ids in want.items():
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert all(r.length == packing.LENGTH for r in own[1:]) and (len(ids) > packing.LENGTH or len(own) == 1)
        assert np.concatenate([whole[r.sequence_id][r.offset:r.offset + r.length] for r in own]).tolist() == ids
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own)


def best_fit_decreasing(lengths, full):
    room = []
    for n in sorted(lengths, reverse=True):
        fits = [k for k, free in enumerate(room) if free >= n]
        if fits:
            room[min(fits, key=lambda k: room[k])] -= n
        else:
            room.append(full - n)
    return len(room)


@pytest.mark.parametrize("lengths", [[], [64], [1] * 500, [33] * 50, [40, 24] * 30, None])
def test_places_take_hardly_more_than_best_fit(lengths):
    lengths = np.random.default_rng(1).integers(1, 65, 1500).tolist() if lengths is None else lengths
    counts = np.bincount(lengths, minlength=65).astype(np.int64)
    plan = packing.chosen_patterns(counts)
    packed = np.zeros(65, dtype=np.int64)
    for pattern, times in plan:
        assert times > 0 and sum(n * many for n, many in pattern.items()) <= 64
        for n, many in pattern.items():
            packed[n] += times * many
    assert packed.tolist() == counts.tolist()
    assert sum(times for _, times in plan) <= 1.01 * best_fit_decreasing(lengths, 64)


def test_hot_length_and_empty_table(spark, definition, tmp_path):
    same = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"))
    packing.pieces(same, definition, length=10).write.parquet(str(tmp_path / "same"))
    assert check(packing.packed(spark.read.parquet(str(tmp_path / "same")), 10).collect(), 10) == 1500
    packing.pieces(same.limit(0), definition).write.parquet(str(tmp_path / "none"))
    assert packing.packed(spark.read.parquet(str(tmp_path / "none"))).count() == 0
