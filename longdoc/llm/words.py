"""Vectorized word hashing over the UTF-8 bytes of a column of texts.

Tasks that look at every word of a corpus work on the raw bytes of an Arrow
column with NumPy: no Python object is made per word. Work proceeds in slices
of bounded size, so memory depends on the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_PIECE_BYTES = 1 << 19

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = (values ^ (values >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def seeds(n: int, seed: int) -> np.ndarray:
    """``n`` fixed 64-bit numbers for a seed."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _fold_case(table: np.ndarray) -> np.ndarray:
    table[65:91] = table[97:123]
    return table


_CODES = _fold_case(seeds(256, 7))
_UP = _powers(_BASE, _PIECE_BYTES)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _PIECE_BYTES)

# Bytes that are part of a word: everything but ASCII white space ...
BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False
# ... or only letters and digits, where every byte above ASCII counts as a letter.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[48:58] = LETTERS_AND_DIGITS[65:91] = LETTERS_AND_DIGITS[97:123] = True
LETTERS_AND_DIGITS[128:] = True


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, bytes, offsets): text ``i`` of the run is
    ``bytes[offsets[i]:offsets[i + 1]]``. A null reads as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts in ``data``, with A-Z folded to lower case.

    Returns (hash of each word, byte at which it starts, index of the first
    word of each text plus a closing entry).
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    mask = inside[data]
    first = offsets[:-1][offsets[:-1] < len(data)]
    edge = np.empty(len(data), dtype=bool)
    edge[0] = True
    np.not_equal(mask[1:], mask[:-1], out=edge[1:])
    edge[first] = True
    cuts = np.flatnonzero(edge)
    ends = np.append(cuts[1:], len(data))
    in_word = mask[cuts]
    starts, ends = cuts[in_word], ends[in_word]
    hashes = np.empty(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):
        at = int(starts[word])
        stop = max(word + 1, int(np.searchsorted(ends, at + _PIECE_BYTES - 1, side="right")))
        if ends[word] - at >= _PIECE_BYTES:
            hashes[word] = _long_word(data[at : ends[word]])
            word += 1
            continue
        n = int(ends[stop - 1]) - at
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_CODES[data[at : at + n]] * _UP[:n], out=sums[1:])
        s, e = starts[word:stop] - at, ends[word:stop] - at
        hashes[word:stop] = mix((sums[e] - sums[s]) * _DOWN[s])
        word = stop
    return hashes, starts, np.searchsorted(starts, offsets)


def _long_word(data: np.ndarray) -> np.uint64:
    """Hash of one word longer than a piece, built piece by piece."""
    total = np.uint64(len(data))
    for at in range(0, len(data), _PIECE_BYTES):
        part = data[at : at + _PIECE_BYTES]
        with np.errstate(over="ignore"):
            total = mix(np.array([total + (_CODES[part] * _UP[: len(part)]).sum()], dtype=np.uint64))[0]
    return total


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, repeats included.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none. Returns (hashes, index of each text's first
    shingle plus a closing entry).
    """
    counts = np.diff(first)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(n)))
    if not len(words):
        return np.zeros(0, np.uint64), bounds
    steps = _powers(_BASE, width + 1)
    padded = np.concatenate((words, np.zeros(width, dtype=np.uint64)))
    rolled = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        rolled += padded[k : k + len(words)] * steps[k]
    keep = np.repeat(first[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
    out = rolled[keep]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        own = words[first[i] : first[i + 1]]
        out[bounds[i]] = (own * steps[: len(own)]).sum() + np.uint64(len(own))
    return mix(out), bounds


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values and drop repeats; returns (values, bounds)."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    return (np.concatenate(parts) if parts else values), np.concatenate(([0], np.cumsum(lengths)))
