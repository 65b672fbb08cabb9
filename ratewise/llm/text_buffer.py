"""Many texts as one byte buffer, so that NumPy handles them without a Python step per word."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LETTER, DIGIT, SPACE = 0, 1, 2, 3


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a line feed after each, and where each begins (one more entry than texts)."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), offsets


def slices(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``most_bytes`` together, null as empty, with the row of the first."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield start, [t or "" for t in texts.slice(start, stop - start).to_pylist()]
        start = stop


@lru_cache(1)
def _two_byte_classes() -> np.ndarray:
    """Class of the characters up to U+07FF, which UTF-8 writes in one or two bytes."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x800)], np.uint8)
    table[[*range(9, 14), 32]] = SPACE
    return table


def byte_classes(data: np.ndarray) -> np.ndarray:
    """Class of the character that each byte belongs to. Longer characters than two bytes count as letters."""
    classes = np.full(256, LETTER, np.uint8)
    classes[:128] = _two_byte_classes()[:128]
    out = classes[data]
    lead = np.flatnonzero((data >= 0xC2) & (data < 0xE0))
    lead = lead[lead + 1 < len(data)]
    code = (data[lead].astype(np.int32) & 0x1F) << 6 | (data[lead + 1] & 0x3F)
    out[lead] = out[lead + 1] = _two_byte_classes()[code]
    return out


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as many as the longest buffer so far has needed."""

    base, up, down = 0x9E3779B97F4A7C15, np.ones(0, np.uint64), np.ones(0, np.uint64)
    numbers = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)  # one per byte value

    @classmethod
    def upto(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            steps = np.empty(count + (count >> 3), np.uint64)
            for name, factor in (("up", cls.base), ("down", pow(cls.base, -1, 1 << 64))):
                steps[:] = factor
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the 64-bit hashes of byte ranges (starts, ends), the same for equal bytes in any buffer.

    One prefix sum over the buffer serves all ranges, so their lengths cost nothing.
    """
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_Powers.numbers[data] * up[:len(data)], dtype=np.uint64, out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, kinds: tuple[int, ...] = (LETTER,)) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each run of characters of the given classes, and the byte after its last."""
    inside = np.zeros(len(data) + 2, np.int8)
    table = np.zeros(4, np.int8)
    table[list(kinds)] = 1
    inside[1:-1] = table[byte_classes(data)]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ranges of an array of hashes, the same for equal sequences anywhere."""
    up, down = _Powers.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
