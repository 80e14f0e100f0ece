"""Words of many texts, hashed together by array operations.

Words are runs of bytes without ASCII white space.  They are read eight bytes at
a time from all texts at once, which takes a small part of the time of a loop
over words, and no memory for words already met.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import blake2b

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)   # masks for n bytes
BLOCK = 4_000_000       # bytes handled at once
LONG_WORD = 256
next_space = re.compile(rb"[ \t-\r]").search


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


def hashes_at(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of the words at some places; eight bytes must follow the last one."""
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    found = lengths.astype(np.uint64)
    for i in np.flatnonzero(lengths > LONG_WORD):
        digest = blake2b(data[starts[i]:starts[i] + lengths[i]], digest_size=8).digest()
        found[i] = int.from_bytes(digest, "little")
    left = np.flatnonzero(lengths <= LONG_WORD)
    at, size = starts[left], lengths[left]
    while len(left):
        found[left] = mixed(found[left] * MULTIPLIER + (eights[at] & FIRST_BYTES[np.minimum(size, 8)]))
        more = size > 8
        left, at, size = left[more], at[more] + 8, size[more] - 8
    return found


def hashed_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the number of words of each text."""
    data = b"\n".join(texts) + b" " * 9
    edges = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    places, hashes, start = [], [], 0
    while start < len(data) - 8:
        found = next_space(data, min(start + BLOCK, len(data) - 9))
        space = SPACE[np.frombuffer(data, np.uint8, found.end() - start, start)]
        turns = np.flatnonzero(space[1:] != space[:-1]) + 1
        turns = turns if space[0] else np.append(0, turns)
        begins, lengths = turns[::2] + start, turns[1::2] - turns[::2]
        places.append(begins)
        hashes.append(hashes_at(data, begins, lengths))
        start = found.end()
    counts = np.diff(np.searchsorted(np.concatenate(places), edges), prepend=0)
    return np.concatenate(hashes), counts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each ``width`` neighbours, whatever text they stand in."""
    count = max(len(words) - width + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = (total ^ (total >> np.uint64(29))) * MULTIPLIER + words[i:i + count]
    return mixed(total)
