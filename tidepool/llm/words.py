"""Words and lines of Arrow string arrays as NumPy arrays of byte spans and 64-bit hashes.

A word is a run of bytes outside ASCII white space.  White space is ASCII, so word limits found
in UTF-8 bytes are those found in code points.  A block of texts is handled at once, without a
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
WHITE_SPACE = b" \t\n\x0b\x0c\r"

_IS_WORD_BYTE = np.ones(256, bool)
_IS_WORD_BYTE[list(WHITE_SPACE)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_LONG_SPAN = 64


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; a bijection, so distinct values stay distinct."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class TextBlock:
    """Bytes of consecutive texts and the limits of each text in them."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        n = len(texts)
        limits = np.frombuffer(offsets, kind, n + 1, texts.offset * np.dtype(kind).itemsize).astype(np.int64)
        size = int(limits[-1] - limits[0])
        self.data = np.zeros(size + 8, np.uint8)
        if size:
            self.data[:size] = np.frombuffer(data, np.uint8, size, int(limits[0]))
        if lower:
            self.data = _LOWER[self.data]
        self.size, self.limits, self.n = size, limits - limits[0], n

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return total[self.limits[1:]] - total[self.limits[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and the index of each text's first word (one more at the end)."""
        inside = _IS_WORD_BYTE[self.data[: self.size]]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.limits[1:-1]
        edges = edges[(edges > 0) & (edges < self.size)]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.limits)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each line (parts between line feeds), and the text it belongs to."""
        feeds = np.flatnonzero(self.data[: self.size] == 10)
        starts = np.concatenate((self.limits[:-1], feeds + 1))
        text = np.concatenate((np.arange(self.n), np.searchsorted(self.limits, feeds, "right") - 1))
        order = np.lexsort((starts, text))
        ends = np.concatenate((feeds, self.limits[1:]))
        ends = ends[np.lexsort((ends, np.concatenate((text[self.n :], np.arange(self.n)))))]
        return starts[order], ends, text[order]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span."""
        import xxhash

        eights = np.ndarray((self.size + 1,), "<u8", self.data, strides=(1,))
        size = ends - starts
        out = mix(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        rows, at, left = np.arange(len(starts)), starts, size
        for _ in range(_LONG_SPAN // 8):
            part = eights[at] & _LOW_BYTES[np.minimum(left, 8)]
            out[rows] = mix(out[rows] ^ part)
            more = left > 8
            if not more.any():
                return out
            rows, at, left = rows[more], at[more] + 8, left[more] - 8
        raw = memoryview(self.data)
        for row, a, n in zip(rows.tolist(), at.tolist(), left.tolist(), strict=True):
            out[row] ^= np.uint64(xxhash.xxh3_64_intdigest(raw[a : a + n]))
        return out


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring items, in order."""
    n = max(0, len(hashes) - length + 1)
    out = hashes[:n].copy()
    for k in range(1, length):
        out = mix(out + np.uint64(k)) ^ hashes[k : k + n]
    return mix(out)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about ``size`` bytes; a longer text has a slice of its own."""
    if not len(texts):
        return
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + size, "right")))
        yield texts.slice(start, end - start)
        start = end


def ragged(values: np.ndarray, limits: np.ndarray) -> pa.Array:
    """An Arrow list array whose row ``i`` is ``values[limits[i]:limits[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(values))
