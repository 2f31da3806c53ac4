"""Hash the words of many texts at once with numpy, inside Arrow-batched tasks.

A word is a maximal run of bytes that a 256-entry table maps to something other
than 0. Its hash is a polynomial over the mapped bytes modulo 2**64, read off a
running sum, so the cost per byte does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time, so that the working arrays stay in the CPU's cache.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_table(separators: bytes, lower: bool = True) -> np.ndarray:
    """Map separators to 0 and every other byte to 1 + itself, capitals A-Z lower-cased."""
    table = np.arange(1, 257, dtype=np.uint16)
    if lower:
        table[65:91] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


# Words between white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = byte_table(b" \t\n\v\f\r")
# Words of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    while len(_powers["up"]) < n:
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            p = _powers[key]
            _powers[key] = np.concatenate([p, p * np.uint64(pow(base, len(p), 1 << 64))])
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def texts_of(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def in_parts(batches: Iterator[pa.RecordBatch], column: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``limit`` bytes of text each, so that a worker's arrays stay small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def blocks(texts: list[bytes], limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``limit`` bytes each; a longer text is a block of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes], table: np.ndarray, prefix: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more at the end).

    With ``prefix``, only the first so many bytes of each word count.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for lo, hi in blocks(texts):
        part = texts[lo:hi]
        code = table[np.frombuffer(b" " + b" ".join(part) + b" ", np.uint8)]
        inside = code != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        start, end = edges[0::2], edges[1::2]
        end = end if prefix is None else np.minimum(end, start + prefix)
        up, down = powers(len(code))
        total = np.cumsum(code * up)
        hashes.append(mix((total[end - 1] - total[start - 1]) * down[start]))
        first = np.cumsum([1] + [len(t) + 1 for t in part])
        counts.append(np.diff(np.searchsorted(start, first)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word (windows may cross texts; the caller masks them)."""
    n = max(0, len(words) - size + 1)
    h = np.zeros(n, np.uint64)
    for k in range(size):
        h = h * np.uint64(0xFF51AFD7ED558CCD) + words[k:k + n]
    return mix(h)
