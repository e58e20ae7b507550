"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

The distinct pieces of many documents are laid end to end.  An inverted index
lists where the pairs of neighbouring tokens that may merge occur, in bands of
merges with neighbouring ranks.  The merges are then replayed in the order of
their ranks: each visits only the listed places, joins the pairs, and lists the
new pairs with the neighbours it has touched.  Pieces don't touch each other,
so within a band every piece applies its own next merge at the same time.  A
piece is encoded once, however often it occurs.

Spark deals out the documents; a task replays the merges for each stretch of
its texts, so no vocabulary of the whole corpus is gathered anywhere.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import held_table, release, slices, small_batches, text_bytes

#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = regex.compile(PATTERN)
_LONG_GAP = re.compile(r"\s (?:\s|$)")
_STRETCH_BYTES = 1 << 20
_NONE = np.iinfo(np.int32).max
_BAND_BITS = 9


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The merges of one rank file, ready to be replayed over many pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {(ranks[t[:k]] << 32) + ranks[t[k:]]: rank for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NONE)

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces' tokens end to end, and where each piece starts (one more at the end)."""
        raw = np.frombuffer(b"".join(p + b"\0" for p in pieces), dtype=np.uint8)
        ends = np.cumsum([len(p) + 1 for p in pieces], dtype=np.int64) - 1
        token = self.bytes[raw]
        token[ends] = -1
        after = np.arange(1, len(token) + 1, dtype=np.int32)
        before = np.arange(-1, len(token) - 1, dtype=np.int32)
        rank = np.full(len(token), _NONE, dtype=np.int32)
        rank[:-1] = self._rank(token[:-1], token[1:])

        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), np.diff(ends, prepend=-1))
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def listed(places: np.ndarray) -> None:
            places = places[rank[places] != _NONE]
            bands = (rank[places] >> _BAND_BITS).astype(np.int16)
            order = np.argsort(bands, kind="stable")
            places, bands = places[order], bands[order]
            first = np.flatnonzero(np.diff(bands, prepend=-1))
            for band, group in zip(bands[first].tolist(), np.split(places, first[1:])):
                if band not in index:
                    index[band] = []
                    heapq.heappush(queue, band)
                index[band].append(group)

        listed(np.arange(len(token), dtype=np.int32))
        while queue:
            band = heapq.heappop(queue)
            at = np.sort(np.concatenate(index.pop(band)))
            at = at[(rank[at] >> _BAND_BITS == band) & (np.diff(at, prepend=-1) > 0)]
            if not len(at):
                continue
            first = np.flatnonzero(np.diff(piece[at], prepend=-1))
            own = rank[at]
            due = own == np.repeat(np.minimum.reduceat(own, first), np.diff(first, append=len(at)))
            later, at = at[~due], at[due]
            chained = after[at[:-1]] == at[1:]
            if chained.any():  # as in "aaa": every other pair of a run merges, from the left
                start = np.concatenate([[True], ~chained])
                run = np.maximum.accumulate(np.where(start, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            gone = after[at]
            follow = after[gone]
            token[at], token[gone], rank[gone] = rank[at], -2, _NONE
            after[at], before[follow] = follow, at
            left = before[at]
            left = left[left >= 0]
            touched = np.concatenate([at, left])
            rank[touched] = self._rank(token[touched], token[after[touched]])
            listed(np.concatenate([touched, later]))
        starts = np.concatenate([[0], np.cumsum(token >= 0)[ends]])
        return token[token >= 0], starts


@held_table
def _merges(ranks: bytes) -> Merges:
    lines = map(bytes.split, ranks.splitlines())
    return Merges({base64.b64decode(token): int(rank) for token, rank in lines})


def _words(text: str) -> list[str]:
    """The text cut before spaces where no piece reaches over the cut; the spaces themselves are left out."""
    return re.split(r" (?=\S)", text) if _LONG_GAP.search(text) else text.split(" ")


def _pieces(word: str) -> list[str]:
    """What the split pattern makes of one word; plain letters after at most one space are a single piece."""
    return [word] if word.isascii() and (word[1:] if word[:1] == " " else word).isalpha() else _PIECES.findall(word)


def _codes(merges: Merges, words: list[str]) -> list[bytes]:
    """The token ids of each word."""
    number: defaultdict[str, int] = defaultdict(count().__next__)
    parts = [[number[p] for p in _pieces(word)] for word in words]
    tokens, starts = merges.replay([p.encode() for p in number])
    ids, cuts = tokens.astype("<u4").tobytes(), (starts * 4).tolist()
    codes = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
    return [codes[own[0]] if len(own) == 1 else b"".join([codes[p] for p in own]) for own in parts]


def _encode_texts(merges: Merges, texts: list[str]) -> list[bytes]:
    """Token ids of each text; the words of all texts are replayed together."""
    heads, words = set(), set()
    for text in texts:
        head, *rest = _words(text)
        heads.add(head)
        words.update(rest)
    codes = _codes(merges, [*heads, *(" " + word for word in words)])
    first, known = dict(zip(heads, codes)), dict(zip(words, codes[len(heads):]))
    out = []
    for text in texts:
        head, *rest = _words(text)
        out.append(first[head] + b"".join(map(known.__getitem__, rest)))
    return out


def _stretches(merges: Merges, column: pa.Array) -> Iterator[list[bytes]]:
    data, offsets = text_bytes(column)
    for i, j in slices(offsets, _STRETCH_BYTES):
        part = data[offsets[i]:offsets[j]].tobytes()
        own = (offsets[i:j + 1] - offsets[i]).tolist()
        yield _encode_texts(merges, [part[a:b].decode() for a, b in zip(own, own[1:])])
        release()


def _decoded(merges: Merges, ids: bytes) -> bytes:
    return b"".join(map(merges.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers; a null is an empty text.

    ``ranks`` is the content of a rank file; it is bounded by the vocabulary.
    """
    small_batches(SparkSession.getActiveSession())
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ranks)
    return F.arrow_udf(lambda column: pa.array([ids for part in _stretches(_merges(shared.value), column) for ids in part], pa.binary()), "binary")(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that the token ids of ``encode`` stand for; null for null."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ranks)

    def decoded(column: pa.Array) -> pa.Array:
        merges = _merges(shared.value)
        return pa.array([None if own is None else _decoded(merges, own) for own in (x.as_py() for x in column)], pa.binary())

    return F.arrow_udf(decoded, "binary")(ids)


def round_trip(text: Column, ranks: bytes) -> Column:
    """``ids`` as of ``encode`` and ``decoded_sha256``, the digest of what they decode to, in one struct.

    Spark evaluates a function anew inside each function that takes its result;
    here every text is encoded once for both, and its copy stays in the worker.
    """
    small_batches(SparkSession.getActiveSession())
    shared = SparkSession.getActiveSession().sparkContext.broadcast(ranks)

    def both(column: pa.Array) -> pa.Array:
        merges = _merges(shared.value)
        ids, digests = [], []
        for part in _stretches(merges, column):
            ids += part
            digests += [sha256(_decoded(merges, own)).hexdigest() for own in part]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(digests, pa.string())], names=["ids", "decoded_sha256"])

    return F.arrow_udf(both, "ids binary, decoded_sha256 string")(text)


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded_sha256`` of every row, by the rank file ``byte_bpe_50k.tiktoken`` of the folder."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return docs.select("doc_id", round_trip(F.col("text"), ranks).alias("both")).select("doc_id", "both.ids", "both.decoded_sha256")


def ids_with_digests(docs: DataFrame) -> DataFrame:
    """``ids`` as of ``encode``, their number and digests of them and of the text that they decode to, for every row."""
    return encoded_documents(docs).select("doc_id", "ids", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                                          F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")


def token_digests(docs: DataFrame) -> DataFrame:
    """What ``ids_with_digests`` gives, without the ids."""
    return ids_with_digests(docs).drop("ids")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of every stored document."""
    return token_digests(spark.read.parquet(f"{root}/documents.parquet"))
