"""Text columns inside Spark tasks: bounded slices, words and word hashes as arrays.

Arrow hands a task its texts as one UTF-8 buffer with offsets. The helpers here
work on that buffer with numpy, so no Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Tab, line feed, vertical tab, form feed, carriage return and space.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text to take at a time where each byte or word becomes several numbers, some 50 bytes for each byte of text.
ARRAY_SLICE = 1 << 19

_P = 0x9E3779B97F4A7C15 | 1
_P_INV = pow(_P, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches whose second column is text into runs of rows of about ``max_bytes`` of text.

    A longer text makes a run of its own, so memory is bounded by the longest text.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(1)
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the offsets of each text; a null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each run of bytes that are ``inside``, and the number of the first run of each text (one more at the end)."""
    first = np.zeros(len(inside) + 1, dtype=bool)
    first[:-1] = inside
    first[1:-1] &= ~inside[:-1]
    last = np.zeros(len(inside) + 1, dtype=bool)
    last[1:] = inside
    last[1:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    joined = edges[inside[edges] & inside[edges - 1]]
    first[joined] = True
    last[joined] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last), np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the number of the first word of each text (one more at the end)."""
    return runs(~SEPARATORS[data], offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z lower-cased and all others as they are."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int, base: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span stands."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(len(data), _P), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _powers(len(data) + 1, _P_INV)[starts]
    return mix(found + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive word hashes, by starting word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(len(hashes), _P), out=sums[1:])
    return mix((sums[width:] - sums[:n]) * _powers(n, _P_INV))


def window_starts(first_word: np.ndarray, width: int) -> np.ndarray:
    """Whether a window of ``width`` words that starts at each word stays in its text; for all windows of the slice."""
    total = int(first_word[-1])
    inside = np.zeros(max(0, total - width + 1), dtype=bool)
    counts = np.diff(first_word)
    owner_end = np.repeat(first_word[1:], counts)[: len(inside)]
    np.less_equal(np.arange(len(inside)) + width, owner_end, out=inside)
    return inside
