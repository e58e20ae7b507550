"""Words and their hashes, found on the raw bytes of a whole column of text.

The helpers work on Arrow arrays inside Python functions that Spark runs on
its partitions.  A word is a run of bytes marked in a 256-entry table; since
every byte of a non-ASCII UTF-8 character is 128 or more, such a table can
treat all non-ASCII characters as one kind without decoding anything.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Digits, letters and every non-ASCII byte.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 2,500 rows or 16 MB.

    Texts are longer than most columns, and a Python worker holds a batch, its
    results and their Arrow copies at once.  The session keeps the setting, as
    the batches are only cut when a result is asked for.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2500")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def release() -> None:
    """Give freed memory back to the system: Spark keeps idle Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


_held: dict[Callable, tuple[object, object]] = {}


def held_table(build: Callable) -> Callable:
    """Keep what ``build`` makes of its argument until this or another such function makes something else.

    Python workers outlive a stage, so the tables of all operators would add up in them.
    """
    @wraps(build)
    def table(source):
        if build not in _held or _held[build][0] != source:
            _held.clear()
            release()
            _held[build] = source, build(source)
        return _held[build][1]

    return table


def _byte_values() -> np.ndarray:
    """A fixed random number for every byte; A-Z share those of a-z."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


BYTE_VALUES = _byte_values()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)
    return of(_BASE), of(_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, end to end, and where each text starts; a null is an empty text."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if column.null_count:
        column = column.fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``most`` bytes; a longer text stands alone."""
    start, count = 0, len(offsets) - 1
    while start < count:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, min(end, count)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = ALNUM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more at the end)."""
    word = kind[data]
    before, after = np.zeros_like(word), np.zeros_like(word)
    before[1:], after[:-1] = word[:-1], word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner], after[inner - 1] = False, False
    starts = np.flatnonzero(word & ~before)
    return starts, np.flatnonzero(word & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of every word, the same for A-Z and a-z unless ``values`` tells them apart.

    Prefix sums of a polynomial over the bytes give each word's own
    polynomial as a difference, moved to position zero.
    """
    size = max(SLICE_BYTES, len(data))
    powers, inverse = _powers(1 << int(size - 1).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])
