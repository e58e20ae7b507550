"""Token ids in binary files of patched frame-of-reference blocks.

Ids are stored in blocks of 256.  Each block keeps its smallest id and the
differences to it, packed with as many bits as nine tenths of them need; the
high bits of the others stand in a list of exceptions.  The starts of all
blocks are indexed, so any block can be read alone.

A token store is a Parquet folder that Spark commits as a whole: each row is a
self-contained segment of packed ids, with the documents that lie in it.
Segments follow one another in ascending document order.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm.texts import held_table
from ledgerspark.session import work_root

BLOCK = 256
PACKED_SHARE = 0.9
END_ID = 1
SEGMENT_IDS = 1 << 20

_HEAD = struct.Struct("<4sIII")
_MAGIC = b"PFR1"
_KNOWN_WORDS = 1_200_000
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_WORDS_PER_LINE = 100


def _split(buffer: np.ndarray, *sizes_types) -> list[np.ndarray]:
    out, at = [], 0
    for size, kind in sizes_types:
        end = at + size * np.dtype(kind).itemsize
        out.append(buffer[at:end].view(kind))
        at = end
    return [*out, buffer[at:]]


def pack(ids: np.ndarray) -> bytes:
    """The unsigned 32-bit ``ids`` as one packed segment."""
    blocks = -(-len(ids) // BLOCK)
    grid = np.zeros(blocks * BLOCK, dtype="<u4")
    grid[:len(ids)] = ids
    grid[len(ids):] = ids[-1:] if len(ids) else 0
    grid = grid.reshape(blocks, BLOCK)
    least = grid.min(axis=1) if blocks else np.zeros(0, "<u4")
    rest = grid - least[:, None]
    bits = np.ceil(np.log2(rest.astype(np.float64) + 1)).astype(np.uint8)
    at = int(PACKED_SHARE * (BLOCK - 1))
    widths = np.partition(bits, at, axis=1)[:, at]
    block, place = np.nonzero(bits > widths[:, None])
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint32) * (BLOCK // 8))]).astype("<u4")
    body = np.zeros(starts[-1], dtype=np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        low = np.unpackbits(rest[own].view(np.uint8), axis=1, bitorder="little").reshape(-1, BLOCK, 32)[:, :, :width]
        packed = np.packbits(low.reshape(len(own), -1), axis=1, bitorder="little")
        body[starts[own][:, None] + np.arange(packed.shape[1])] = packed
    high = (rest[block, place].astype(np.uint64) >> widths[block].astype(np.uint64)).astype("<u4")
    lists = np.bincount(block, minlength=blocks).astype("<u2")
    return b"".join([_HEAD.pack(_MAGIC, len(ids), blocks, len(high)), least.tobytes(), starts.tobytes(), high.tobytes(),
                     lists.tobytes(), widths.tobytes(), place.astype(np.uint8).tobytes(), body.tobytes()])


def unpack(segment: bytes) -> np.ndarray:
    """The ids of a packed segment."""
    magic, count, blocks, exceptions = _HEAD.unpack_from(segment)
    if magic != _MAGIC:
        raise ValueError("not a packed token segment")
    least, starts, high, lists, widths, place, body = _split(
        np.frombuffer(segment, np.uint8)[_HEAD.size:], (blocks, "<u4"), (blocks + 1, "<u4"), (exceptions, "<u4"),
        (blocks, "<u2"), (blocks, "u1"), (exceptions, "u1"))
    rest = np.zeros((blocks, BLOCK), dtype="<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        packed = body[starts[:-1][own][:, None] + np.arange(width * BLOCK // 8)]
        bits = np.zeros((len(own), BLOCK, 32), dtype=np.uint8)
        bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
        rest[own] = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little").view("<u4")
    block = np.repeat(np.arange(blocks), lists)
    rest[block, place] |= (high.astype(np.uint64) << widths[block].astype(np.uint64)).astype("<u4")
    return (rest + least[:, None]).ravel()[:count]


@held_table
def _tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray, dict[str, bytes]]:
    """The tokenizer, which of its ids end a word, and the words met so far."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    suffix, vocabulary = tokenizer.model.end_of_word_suffix, tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True
    return tokenizer, ends, {"": b""}


def _line_codes(tokenizer: Tokenizer, ends: np.ndarray, parts: list[str]) -> list[bytes]:
    """Ids of each part; parts are encoded in lines of many, and told apart by the ids that end a word."""
    lines = [" ".join(parts[k:k + _WORDS_PER_LINE]) for k in range(0, len(parts), _WORDS_PER_LINE)]
    found = [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
    ids = np.concatenate([np.zeros(0, "<u4"), *found])
    cuts = [0, *((np.flatnonzero(ends[ids]) + 1) * 4).tolist()]
    raw = ids.tobytes()
    return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


def _codes(tokenizer: Tokenizer, ends: np.ndarray, words: list[str]) -> list[bytes]:
    """Ids of each word.

    The tokenizer splits letters from the marks that follow them and ignores
    case, so letters and marks are encoded once for all words that have them.
    Words of any other form are encoded one by one.
    """
    plain = [m and (m[1].lower(), m[2]) for m in map(_PLAIN.fullmatch, words)]
    others = [w for w, m in zip(words, plain) if not m]
    found = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
    parts = list({part for m in plain if m for part in m if part})
    known = dict(zip(parts, _line_codes(tokenizer, ends, parts), strict=True))
    known[""] = b""
    return [known[m[0]] + known[m[1]] if m else np.array(next(found).ids, "<u4").tobytes() for m in plain]


def _encode(definition: str, texts: list[str]) -> list[bytes]:
    """Ids of each text.  No token reaches over a space or line end, and words met before are not encoded again."""
    tokenizer, ends, known = _tokenizer(definition)
    if len(known) > _KNOWN_WORDS:
        known.clear()
        known[""] = b""
    new: set[str] = set()
    for text in texts:
        new.update(filterfalse(known.__contains__, text.replace("\n", " ").split(" ")))
    words = list(new)
    known.update(zip(words, _codes(tokenizer, ends, words)))
    return [b"".join(map(known.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]


_SEGMENT = "shard int, first bigint, n_ids bigint, doc_ids array<bigint>, sizes array<bigint>, packed binary"


def write_token_store(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode every text, end it with ``end_id`` and write the ids in ascending order of document id.

    ``tokenizer`` is the tokenizer's definition (JSON), bounded by its vocabulary.
    A null text is empty.  Rows without an id come first; rows under one id follow
    each other in the order of a hash of their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), F.xxhash64(text).alias("tie"))
            .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, ids, names, sizes, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def segment() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(ids), "<u4"))
            row = {"shard": shard, "first": first, "n_ids": size, "doc_ids": names, "sizes": sizes, "packed": packed}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                for name, own in zip(part.column(0).to_pylist(), _encode(shared.value, part.column(1).to_pylist())):
                    ids.append(own + end)
                    names.append(name)
                    sizes.append(len(own) // 4 + 1)
                    size += sizes[-1]
                    if size >= SEGMENT_IDS:
                        yield segment()
                        first, ids, names, sizes, size = first + size, [], [], [], 0
        if names:
            yield segment()

    rows.mapInArrow(segments, _SEGMENT).write.parquet(path)


_ARROW = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int64())), ("packed", pa.binary())])


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of each stored document."""
    store = spark.read.parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (store.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
              .select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, first, names, sizes, packed = (column[row].as_py() for column in batch.columns)
                ends = np.cumsum(sizes)
                raw = unpack(packed).tobytes()
                sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(names), pa.int32()), pa.array(names, pa.int64()), pa.array(first + ends - sizes),
                     pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())], names=["shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    read = (store.select("shard", "first", "doc_ids", "sizes", "packed")
            .mapInArrow(documents, "shard int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint"))
    return read.join(shards, "shard").select("doc_id", (F.col("at") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_store(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all stored documents as a token store in the shared work folder and list what it holds."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{work_root(spark)}/token-store-{uuid.uuid4().hex}"
    write_token_store(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer)
    return stored_documents(spark, path)
