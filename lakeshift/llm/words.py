"""Words and shingles of whole texts as 64-bit hashes, computed on arrays of bytes.

A word is a run of characters other than space and the controls from tab to carriage
return; A to Z count as lower case. Hashes are equal for equal words and, but for chance
hits of about one in 2**64, for no others.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once.
BLOCK = 1 << 16

_STEP, _STEP_BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """(is white space, value) of each byte."""
    space = np.zeros(256, dtype=bool)
    space[[32, *range(9, 14)]] = True
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    values[65:91] = values[97:123]
    return space, values


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash's step from 0 to BLOCK, and their inverses."""
    up, down = np.full(BLOCK + 1, _STEP), np.full(BLOCK + 1, _STEP_BACK)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of all texts in a row, text ``i`` at
    ``bounds[i]:bounds[i + 1]``. A null text has none.

    The bytes are read in blocks of fixed size, so the working memory follows the number of
    words. A word may reach over any number of blocks.
    """
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    spaced = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), empty), empty, space)
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    if not len(spaced) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(spaced) + 1, np.int64)
    data = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    (is_space, values), (up, down) = _byte_tables(), _powers()
    starts, hashes = [], []
    power, back, after_space = up[:1], down[:1], np.ones(1, bool)
    inside, begun = np.zeros(1, np.uint64), (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    for at in range(0, len(data), BLOCK):
        block = data[at:at + BLOCK]
        spaces = np.concatenate((after_space, is_space[block]))
        found = np.flatnonzero(spaces[1:] != spaces[:-1])  # where words start and end, in turn
        inside = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[block] * up[:len(block)]))) * power + inside[-1:]
        edges, sums, backs = map(np.concatenate, zip(begun, (found + at, inside[found], down[found] * back), strict=True))
        whole = len(edges) & ~1
        lengths = edges[1:whole:2] - edges[:whole:2]
        hashes.append(mix((sums[1:whole:2] - sums[:whole:2]) * backs[:whole:2] + lengths.astype(np.uint64)))
        starts.append(edges[:whole:2])
        begun = edges[whole:], sums[whole:], backs[whole:]
        power, back, after_space = power * up[-1:], back * down[-1:], spaces[-1:]
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets - offsets[0])


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``size`` words of each text. A text with fewer words
    has one shingle of all of them; a text without words has none."""
    hashes, bounds = word_hashes(texts)
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for at in range(0, len(runs), BLOCK):
        block = runs[at:at + BLOCK]
        for i in range(size):
            block[:] = mix(block * _STEP + hashes[at + i:at + i + len(block)])
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= size:
            sets.append(np.unique(runs[start:end - size + 1]))
        else:
            whole = np.full(int(end > start), end - start, np.uint64)
            for word in hashes[start:end]:
                whole = mix(whole * _STEP + word)
            sets.append(whole)
    return sets
