"""Packing documents into token sequences of one length with hardly any padding.

Documents become token ids with an end mark; only those that are too long for a
sequence are cut.  What matters for packing is then how often each length occurs,
a histogram that has as many entries as a sequence has tokens, however large the
corpus is.  On the driver, patterns of up to three lengths that fill a sequence
exactly are enumerated, non-negative least squares fit how often each is repeated,
and what rounding leaves is packed by best fit.  Spark numbers the pieces of each
length, and a piece's number tells its place.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm.texts import held_table, release, slices, small_batches, text_bytes, word_hashes
from ledgerspark.operators.ranking import row_numbers
from ledgerspark.session import work_root

LENGTH = 1024
END_ID = 2
FITTING_STEPS = 400
FITTED_SHARES = (0.95, 0.8, 0.5, 0.25)

_KNOWN_UNITS = 3_000_000
_WORDS_PER_LINE = 500
_STRETCH_BYTES = 4 << 20


# ------------------------------------------------------------------ token ids

#: Kinds of bytes: letters, digits, marks, the space, other ASCII white space; 0 for what ASCII doesn't tell.
_LETTER, _DIGIT, _MARK, _SPACE, _GAP = range(1, 6)
_KINDS = np.full(256, _MARK, dtype=np.uint8)
_KINDS[[*range(65, 91), *range(97, 123)]], _KINDS[48:58], _KINDS[9:14], _KINDS[32], _KINDS[128:] = _LETTER, _DIGIT, _GAP, _SPACE, 0
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ONE_WORD = re.compile(r" ?\S+")


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that a byte-level tokenizer gives the parts the same ids as the whole.

    Such tokenizers first split letters, digits and marks from each other, each
    with one space before them.  Cuts near other scripts are left out, as are those
    after an apostrophe, which can belong to the letters behind it.
    """
    kind = _KINDS[data]
    accented = np.flatnonzero(data[:-1] == 0xC3)
    accented = accented[(data[accented + 1] != 0x97) & (data[accented + 1] != 0xB7)]
    kind[accented] = kind[accented + 1] = _LETTER
    solid = (kind > 0) & (kind < _SPACE)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = solid[1:] & solid[:-1] & (kind[1:] != kind[:-1]) & (data[:-1] != ord("'"))
    cut[:-2] |= (kind[:-1] == _SPACE) & solid[1:]
    gaps = np.flatnonzero((kind[1:-1] == _GAP) & solid[:-2] & solid[2:]) + 1
    cut[gaps] = cut[gaps + 1] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class UnitIds:
    """Token ids of texts by a byte-level tokenizer that encodes every distinct unit (see ``unit_starts``) once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.forget()

    def forget(self) -> None:
        self.hashes, self.at, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def _encode_units(self, units: list[str]) -> list[np.ndarray]:
        """Ids of each unit; single words are encoded in lines of many."""
        simple = [bool(_ONE_WORD.fullmatch(unit)) for unit in units]
        words, others = list(compress(units, simple)), [unit for unit, one in zip(units, simple) if not one]
        lines = ["\n".join(words[k:k + _WORDS_PER_LINE]) for k in range(0, len(words), _WORDS_PER_LINE)]
        found: list[np.ndarray] = []
        for line in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(line.ids, "<u4")
            ends = np.flatnonzero(ids == self.line_end)
            found += [ids[a:b] for a, b in zip([0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)])]
        rest = iter([np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)])
        own = iter(found)
        return [next(own) if one else next(rest) for one in simple]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        raw = data.tobytes()
        codes = self._encode_units([raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
        size = np.array([len(ids) for ids in codes], dtype=np.int64)
        place = np.searchsorted(self.hashes, hashes)
        self.at = np.insert(self.at, place, len(self.ids) + np.cumsum(size) - size)
        self.size, self.hashes = np.insert(self.size, place, size), np.insert(self.hashes, place, hashes)
        self.ids = np.concatenate([self.ids, *codes])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids start (one more at the end)."""
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros_like(offsets)
        starts = unit_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, unit = np.unique(word_hashes(data, starts, ends, _BYTE_VALUES), return_index=True, return_inverse=True)
        if len(self.hashes) > _KNOWN_UNITS or len(self.ids) > 8 * _KNOWN_UNITS:
            self.forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        self._learn(data, starts[first[new]], ends[first[new]], hashes[new])
        known = np.searchsorted(self.hashes, hashes)
        size, at = self.size[known][unit], self.at[known][unit]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(at - before[:-1], size) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, offsets)]

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text."""
        ids, cuts = self.encode(data, offsets)
        out = np.split(ids, cuts[1:-1])
        raw = data.tobytes()
        if any(token in raw for token in self.special):  # a special token is one id, whatever stands around it
            for row, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                if any(token in raw[a:b] for token in self.special):
                    out[row] = np.array(self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids, "<u4")
        return out


@held_table
def _unit_ids(definition: str) -> UnitIds:
    return UnitIds(definition)


_PIECE = "doc_id {}, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint"


def pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """The ids of every text with ``end_id`` after them, cut only where they don't fit into ``length``.

    All pieces of a cut document but the first are full.  A null text is empty.
    ``tokenizer`` is the tokenizer's definition (JSON), bounded by its vocabulary.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _unit_ids(shared.value)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for i, j in slices(offsets, _STRETCH_BYTES):
                rows: list[tuple] = []
                for row, ids in enumerate(units.encode_texts(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]), i):
                    ids = ids.tobytes() + end
                    first = (len(ids) // 4 - 1) % length + 1
                    starts = [0, *range(first, len(ids) // 4, length)]
                    rows += [(row, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4]))]
                row, number, start, size, raw = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                     pa.array(raw, pa.binary()), pa.array(map(zlib.crc32, raw), pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids", "ids_crc32"])
        release()

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, _PIECE.format(rows.schema["doc_id"].dataType.simpleString()))


# ------------------------------------------------------------------- patterns

def full_patterns(counts: np.ndarray) -> np.ndarray:
    """Every choice of one to three lengths that occur and fill a sequence exactly; 0 stands for no document.

    ``counts[n]`` is the number of pieces of length n, and the last n is the sequence's length.
    """
    full = len(counts) - 1
    occurs = counts > 0
    occurs[0] = True
    largest, second = np.meshgrid(np.arange(full, 0, -1), np.arange(full + 1), indexing="ij")
    largest, second = largest.ravel(), second.ravel()
    third = full - largest - second
    fits = (second <= largest) & (third >= 0) & (third <= second)
    patterns = np.column_stack([largest[fits], second[fits], third[fits]])
    return patterns[occurs[patterns].all(axis=1)]


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FITTING_STEPS) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern so that the lengths used come closest to ``counts``.

    Multiplicative steps keep every figure non-negative and never raise the squared error.
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    target = wanted[patterns].sum(axis=1)
    repeats = np.full(len(patterns), wanted.sum() / max(len(patterns), 1))
    for _ in range(steps):
        used = sum(np.bincount(lengths, repeats, len(counts)) for lengths in patterns.T)
        used[0] = 0
        repeats *= target / np.maximum(used[patterns].sum(axis=1), 1e-300)
    return repeats


def rounded_repeats(patterns: np.ndarray, repeats: np.ndarray, left: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Whole repeats of each pattern, carrying what rounding leaves to the next; what they use is taken off ``left``."""
    carried = 0.0
    for lengths, wanted in zip(patterns.tolist(), repeats.tolist()):
        carried += wanted
        times = int(carried + 0.5)
        if times < 1:
            continue
        pattern = {n: lengths.count(n) for n in lengths if n}
        times = min([times, *(int(left[n]) // many for n, many in pattern.items())])
        carried = min(carried - times, 1.0)
        if times:
            for n, many in pattern.items():
                left[n] -= times * many
            yield pattern, times


def best_fits(left: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Pack what is left, longest first, each piece into the sequence with the least room that is enough.

    Sequences with equal contents are one entry with a count, so all pieces of a
    length are placed in a few steps, however many there are.
    """
    full = len(left) - 1
    room: dict[int, list[tuple[dict[int, int], int]]] = {}
    spaces: list[int] = []
    for n in range(full, 0, -1):
        many = int(left[n])
        while many:
            at = bisect_left(spaces, n)
            if at == len(spaces):
                pattern, there, space = {}, -(-many // (full // n)), full
            else:
                space = spaces[at]
                pattern, there = room[space].pop()
                if not room[space]:
                    del room[space]
            each = min(space // n, many)
            times = min(many // each, there)
            if times < there:
                room.setdefault(space, []).append((pattern, there - times))
            rest = space - each * n
            room.setdefault(rest, []).append((pattern | {n: each}, times))
            spaces = sorted(room)
            many -= times * each
    left[:] = 0
    for own in room.values():
        yield from own


def chosen_patterns(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Patterns and their repeats that hold every piece in the fewest sequences found.

    Best fit packs better if it gets more than what rounding leaves, so a few shares
    of the fitted repeats are tried.
    """
    patterns = full_patterns(counts)
    repeats = fitted_repeats(patterns, counts)
    tried = []
    for share in FITTED_SHARES:
        left = counts.copy()
        tried.append([*rounded_repeats(patterns, share * repeats, left), *best_fits(left)])
    return min(tried, key=lambda plan: sum(times for _, times in plan))


def places(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first number, pieces a sequence, first sequence and offset.

    The rows are sorted by length and first number.  Their number is bounded by the sequence length, not by the corpus.
    """
    used, sequence, rows = np.zeros(len(counts), dtype=np.int64), 0, []
    for pattern, times in chosen_patterns(counts.astype(np.int64)):
        offset = 0
        for n, many in pattern.items():
            rows.append((n, used[n], many, sequence, offset))
            used[n] += times * many
            offset += n * many
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


# ---------------------------------------------------------------------- Spark

def _placed(plan: np.ndarray, length: Column, number: Column) -> Column:
    """``sequence_id`` and ``offset`` of the pieces of a length by their numbers from 0."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(plan)

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        size, own = length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        key = lambda n, k: (n.astype(np.uint64) << np.uint64(48)) + k.astype(np.uint64)
        row = shared.value[np.searchsorted(key(shared.value[:, 0], shared.value[:, 1]), key(size, own), "right") - 1]
        turn = own - row[:, 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + turn // row[:, 2]), pa.array(row[:, 4] + turn % row[:, 2] * size)],
                                          names=["sequence_id", "offset"])

    return F.arrow_udf(place, "sequence_id bigint, offset bigint")(length, number)


def packed(cut: DataFrame, length: int = LENGTH) -> DataFrame:
    """The stored ``pieces`` with their ``sequence_id`` and their ``offset`` there.

    ``cut`` is read twice, so it should be a written table; its ``ids`` may be left out.
    No sequence is longer than ``length`` or has a gap.  An empty table gives an empty one.
    """
    counts = np.zeros(length + 1, dtype=np.int64)
    for size, many in cut.groupBy("length").count().collect():
        counts[size] = many
    numbered = row_numbers(cut, ["length"], ["doc_id", "piece", "ids_crc32"], "number")
    place = _placed(places(counts), F.col("length"), F.col("number") - 1)
    return numbered.withColumn("place", place).select(*cut.columns, "place.sequence_id", "place.offset")


def sequences(placed: DataFrame) -> DataFrame:
    """The ids of each sequence of ``packed``, end to end, and the documents in it."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id")))
    joined = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return (placed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids")))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut all stored documents into pieces, store these in the shared work folder and pack them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{work_root(spark)}/packing-{uuid.uuid4().hex}"
    pieces(spark.read.parquet(f"{root}/documents.parquet"), tokenizer).write.parquet(path)
    return packed(spark.read.parquet(path).drop("ids"))
