"""Helpers shared by the corpus operators: checked broadcasts, document keys and fast word hashing.

Word hashing works on the UTF-8 buffers of Arrow batches with numpy, so a task never builds one
Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than the space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows up to which a side of a join is small enough to send to every executor.
BROADCAST_ROWS = 200_000

#: Bytes of text hashed at once; bounds the memory of a task whatever its batches hold.
SLICE_BYTES = 4_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark narrow, stored rows for a broadcast join if they are few; else leave the join to a shuffle."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def document_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of a document: equal for rows repeated in full, defined for null ids."""
    return F.xxhash64(doc_id, text)


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it makes no two values equal)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes (one row at least).

    Yields the first row's index, the run's UTF-8 bytes and its row offsets in them; a null text is empty.
    """
    data = column.fill_null("").cast(pa.large_binary())
    if not len(data):
        return
    offsets = np.frombuffer(data.buffers()[1], dtype=np.int64)[data.offset : data.offset + len(data) + 1]
    raw = np.frombuffer(data.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(data):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class WordHasher:
    """Hashes the words of many texts at once; A-Z count as a-z.

    ``letters_only`` also splits words at ASCII digits and punctuation, so that ``"well,"`` is ``well``.
    """

    def __init__(self, letters_only: bool = False) -> None:
        table = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        table[65:91] = table[97:123]
        self.breaks = np.zeros(256, dtype=bool)
        self.breaks[[32, *range(9, 14)]] = True
        if letters_only:
            self.breaks[:128] = True
            self.breaks[[*range(65, 91), *range(97, 123)]] = False
        self.table, self.up, self.down = table, powers(_BASE, 1), powers(_BASE_INVERSE, 1)

    def __call__(self, raw: np.ndarray, offsets: np.ndarray, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
        """64-bit word hashes in text order, and each row's offsets among them.

        With ``stems``, the hashes have one more row for each length in it: of each word's first so many bytes.
        """
        if len(self.up) < len(raw) + 1:
            size = max(len(raw), SLICE_BYTES) + 1
            self.up, self.down = powers(_BASE, size), powers(_BASE_INVERSE, size)
        inside = ~self.breaks[raw]
        edge = np.zeros(len(raw) + 1, dtype=bool)
        edge[offsets] = True
        before, after = np.ones(len(raw), dtype=bool), np.ones(len(raw), dtype=bool)
        before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
        starts = np.flatnonzero(inside & (before | edge[:-1]))
        ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum(self.table[raw] * self.up[: len(raw)], out=sums[1:])

        def hashed(stop: np.ndarray) -> np.ndarray:
            return mix64((sums[stop] - sums[starts]) * self.down[starts] + (stop - starts).astype(np.uint64))

        hashes = hashed(ends)
        if stems:
            hashes = np.stack([hashes, *(hashed(np.minimum(ends, starts + n)) for n in stems)])
        return hashes, np.searchsorted(starts, offsets)
