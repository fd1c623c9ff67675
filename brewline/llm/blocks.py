"""Text columns as flat UTF-8 arrays, and 64-bit hashes of their words.

Tasks that only need word identities work on the Arrow buffers of a text
column with numpy, without making a Python string per word. Rows are taken in
blocks of bounded size; one row that exceeds the bound is a block of its own
and is hashed in pieces, so that memory follows the number of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# A word is a run of bytes other than ASCII white space; A-Z count as a-z.
SPACED_WORDS = np.ones(256, dtype=bool)
SPACED_WORDS[[0x20, *range(0x09, 0x0E)]] = False
# A word is a run of letters and digits; ASCII punctuation separates words too.
PLAIN_WORDS = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])
_FOLDED = np.array([c + 32 if 0x41 <= c <= 0x5A else c for c in range(256)], dtype=np.uint64) + np.uint64(1)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for consecutive row ranges of a text column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, flat[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up, down = np.full(n, _BASE), np.full(n, _INVERSE)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different inputs stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_piece(data: np.ndarray, breaks: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    starts_at = inside[1:] & ~inside[:-1]
    ends_at = inside[:-1] & ~inside[1:]
    cut = breaks[(breaks > 0) & (breaks < len(data))]
    joined = cut[inside[cut] & inside[cut + 1]]
    starts_at[joined] = ends_at[joined] = True
    starts, ends = np.flatnonzero(starts_at), np.flatnonzero(ends_at)
    up, down = _powers(max(2 * BLOCK_BYTES, 1 << len(data).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_FOLDED[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED_WORDS
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and the word offsets of its rows.

    Equal words have equal hashes in every block, task and run.
    """
    if len(data) <= 2 * BLOCK_BYTES:
        hashes, starts = _hash_piece(data, offsets, word_bytes)
        return hashes, np.searchsorted(starts, offsets)
    found, at = [], 0  # one long row: cut it between words
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        if end < len(data):
            gaps = np.flatnonzero(~word_bytes[data[at:end]])
            while not len(gaps) and end < len(data):  # one word of more than a block
                end = min(len(data), 2 * end - at)
                gaps = np.flatnonzero(~word_bytes[data[at:end]])
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        found.append(_hash_piece(data[at:end], np.zeros(0, np.int64), word_bytes)[0])
        at = end
    hashes = np.concatenate(found)
    return hashes, np.array([0, len(hashes)])


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges that follow one another; A-Z count as a-z.

    Equal ranges have equal hashes in every block, task and run. Ranges are
    hashed in pieces, so memory follows BLOCK_BYTES or the longest range.
    """
    hashes, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        at = int(starts[first])
        last = max(first + 1, int(np.searchsorted(ends, at + BLOCK_BYTES, side="right")))
        piece = data[at:ends[last - 1]]
        up, down = _powers(max(2 * BLOCK_BYTES, 1 << len(piece).bit_length()))
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_FOLDED[piece] * up[:len(piece)], out=total[1:])
        low, high = starts[first:last] - at, ends[first:last] - at
        hashes[first:last] = mix((total[high] - total[low]) * down[low])
        first = last
    return hashes


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and their row offsets.

    A row with fewer words has one shingle of all its words; a row without words has none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(out[-1]) - np.repeat(out[:-1] - offsets[:-1], made)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), dtype=np.uint64)
    short = np.repeat(np.where(counts < size, counts, size), made)
    for k in range(size):
        word = padded[at + k]
        if k and len(short) and short.min() <= k:
            word = np.where(short > k, word, np.uint64(0))
        total = mix(total * _BASE + word + np.uint64(k + 1))
    return total, out
