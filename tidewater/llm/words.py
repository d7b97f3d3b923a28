"""Hashed words and word shingles of many texts at once, with numpy.

Words are what ASCII white space separates. Each gets a 64-bit hash of its
bytes that is the same on every machine, so hashes serve as global names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
BLOCK_BYTES = 1_000_000
STRETCH = 250_000
SPACES = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (splitmix finish)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTERS = np.where(SPACES, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * BASE))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = powers(int(BASE), 1)
    down = powers(pow(int(BASE), -1, 2**64), 1)

    @classmethod
    def at_least(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up, cls.down = powers(int(BASE), count), powers(pow(int(BASE), -1, 2**64), count)
        return cls.up, cls.down


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin and end in them.

    A word's hash does not depend on its place, so long texts are hashed in
    stretches of about ``STRETCH`` bytes.
    """
    joined = np.frombuffer(b"\n".join(texts), np.uint8)
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(joined):
        end = next_blank(joined, at + STRETCH)
        found, own = hashed_stretch(joined[at:end])
        starts.append(found + at)
        hashes.append(own)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def next_blank(letters: np.ndarray, at: int) -> int:
    """The first place from ``at`` on with white space, or the end."""
    while at < len(letters):
        blank = SPACES[letters[at : at + 4096]]
        if blank.any():
            return at + int(blank.argmax())
        at += 4096
    return len(letters)


def hashed_stretch(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and their hashes."""
    blank = SPACES[letters]
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    up, down = Powers.at_least(len(letters))
    sums = np.add.reduceat(LETTERS[letters] * up[: len(letters)], starts)
    return starts, mix(sums * down[starts])


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; of all words if fewer."""
    if not len(words):
        return words
    take = min(size, len(words))
    count = len(words) - take + 1
    total = np.full(count, take, np.uint64)
    for i in range(take):
        total = total * BASE + words[i : i + count]
    return mix(total)


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch as bytes (null: empty), in blocks of about ``size``
    bytes, each with the place of its first text."""
    block, total, first = [], 0, 0
    for i, value in enumerate(texts.cast(pa.binary())):
        text = value.as_py() or b""
        block.append(text)
        total += len(text)
        if total >= size:
            yield first, block
            block, total, first = [], 0, i + 1
    if block:
        yield first, block
