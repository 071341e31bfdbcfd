"""Words of whole Arrow batches as 64-bit hashes, without a Python string per word.

A word is a run of bytes other than space and the controls 0x09-0x0D. Its hash is a
polynomial over its bytes with wrapping 64-bit arithmetic, so one multiplication and one
segmented sum over the raw text buffer hash every word of a block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The same words as a Java regular expression, for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 1 << 20
SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of its start and of its next element."""
    return mix(left * _BASE + right)


def _byte_values(lower: bool, breaks: Sequence[int]) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(breaks)] = 0
    return values


def _powers(base: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, base)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class WordHasher:
    """Hashes the words of string arrays; made once per task. Words are what stands between the
    bytes ``breaks``."""

    def __init__(self, lower: bool = True, breaks: Sequence[int] = SPACES):
        self.values = _byte_values(lower, breaks)
        self.up, self.down = _powers(_BASE, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in order, and offsets: the words of text ``i`` are
        ``hashes[offsets[i]:offsets[i + 1]]``. A null text has no words."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        _, ends, data = texts.buffers()
        bounds = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], int(bounds[0])
        while at < bounds[-1]:
            stop = self._cut(data, bounds, at)
            first, found = self._block(data[at:stop], bounds[(bounds >= at) & (bounds < stop)] - at)
            starts.append(first + at)
            hashes.append(found)
            at = stop
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)

    def _cut(self, data: np.ndarray, bounds: np.ndarray, at: int) -> int:
        """End of the block that starts at ``at``: between two texts or after a break. Only a
        single longer word makes a longer block."""
        size = BLOCK_BYTES
        while at + size < bounds[-1]:
            text = int(bounds[np.searchsorted(bounds, at + size, "right") - 1])
            spaces = np.flatnonzero(self.values[data[at : at + size]] == 0)
            stop = max(text, at + int(spaces[-1]) + 1 if len(spaces) else at)
            if stop > at:
                return stop
            size *= 2
        return int(bounds[-1])

    def _block(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) > len(self.up):
            self.up, self.down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        values = self.values[data]
        inside = values != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[text_starts] = inside[text_starts]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return starts, np.zeros(0, np.uint64)
        sums = np.add.reduceat(values * self.up[: len(data)], starts)
        return starts, mix(sums * self.down[starts])


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text each (a longer
    text stands alone), so that what a task derives from a batch stays small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)
