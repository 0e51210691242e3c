"""Words of many texts as 64-bit numbers, computed on whole Arrow columns at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# ASCII white space ends a word; every other byte belongs to one.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Bytes hashed at a time.
BLOCK = 1 << 20
# An odd number, and the one whose product with it is 1 in 64 bits.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Numbers whose bits each depend on all bits of ``values``."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_CODES = CODES.copy()
LOWER_CODES[65:91] = CODES[97:123]
# Weight of a byte by its place in the word.
WEIGHTS = mixed(np.arange(1 << 16, dtype=np.uint64) + np.uint64(1 << 32)) | np.uint64(1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and where each text begins and ends in them."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in ``data``; a word never crosses one of ``offsets``."""
    letter = ~SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = letter[:-1], letter[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    return np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = CODES) -> np.ndarray:
    """A 64-bit number for each word; ``codes`` gives each byte value its number."""
    out = np.empty(len(starts), np.uint64)
    lengths = ends - starts
    total = np.concatenate(([0], np.cumsum(lengths)))
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(total, total[a] + BLOCK, "right")) - 1)
        part = data[starts[a] : ends[b - 1]]
        letters = part[~SPACE[part]]
        firsts = total[a:b] - total[a]
        place = np.arange(len(letters)) - np.repeat(firsts, lengths[a:b])
        out[a:b] = np.add.reduceat(codes[letters] * WEIGHTS[place & 0xFFFF], firsts)
        a = b
    return mixed(out + lengths.astype(np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


def running_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit number for each word, like :func:`word_hashes` but other ones, from running sums over all bytes.

    Much faster for many short words, as nothing is looked up by a byte's place in its word.
    """
    out = np.empty(len(starts), np.uint64)
    step, a = min(len(data), BLOCK >> 4), 0
    up, down = _powers(BASE, step), _powers(INVERSE, step)
    while a < len(starts):
        b = int(np.searchsorted(ends, starts[a] + step, "right"))
        if b <= a:  # a word longer than a step
            b, size = a + 1, int(ends[a] - starts[a])
            up, down, step = _powers(BASE, size), _powers(INVERSE, size), size
        part = data[starts[a] : ends[b - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(CODES[part] * up[: len(part)], out=sums[1:])
        first, last = starts[a:b] - starts[a], ends[a:b] - starts[a]
        out[a:b] = (sums[last] - sums[first]) * down[first]
        a = b
    return mixed(out + (ends - starts).astype(np.uint64))


def hashed_words(column: pa.Array, codes: np.ndarray = CODES) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text as numbers, and the index of each text's first word."""
    data, offsets = text_bytes(column)
    starts, ends = find_words(data, offsets)
    return word_hashes(data, starts, ends, codes), np.searchsorted(starts, offsets)
