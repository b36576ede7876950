"""Word hashes for whole batches of texts, computed with numpy on UTF-8 bytes.

A word is a run of bytes other than the six ASCII white-space characters, which
is also what ``bytes.split()`` returns. Hashing bytes in bulk avoids one Python
object per word; operators that compare word sequences work on these hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

SEGMENT_BYTES = 1 << 20  # bytes hashed at a time; about 40 bytes of work memory each
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WHITE_SPACE = re.compile(rb"[\x09-\x0d\x20]")

_is_space = np.zeros(256, dtype=bool)
_is_space[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_byte_codes = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the multiplier, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 2 * len(_powers), 1024), MULTIPLIER)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def hash_words(blob: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's position of every word in ``blob``."""
    data = np.frombuffer(blob, dtype=np.uint8)
    at = np.flatnonzero(~_is_space[data])
    if not len(at):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    begins = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
    lengths = np.diff(np.append(begins, len(at)))
    within = np.arange(len(at)) - np.repeat(begins, lengths)
    values = _byte_codes[data[at]] * powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, begins)), at[begins]


def _hash_long(text: bytes) -> np.ndarray:
    """Word hashes of a text of any length, cut between words."""
    found, begin = [], 0
    while begin < len(text):
        gap = WHITE_SPACE.search(text, begin + SEGMENT_BYTES)
        end = gap.start() if gap else len(text)
        found.append(hash_words(text[begin:end])[0])
        begin = end + 1
    return np.concatenate(found)


def word_groups(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash the words of consecutive texts, about a megabyte at a time.

    Yields ``first, hashes, offsets``: the words of text ``first + i`` are
    ``hashes[offsets[i]:offsets[i + 1]]``. A longer text forms a group of its own.
    """
    first = 0
    while first < len(texts):
        if len(texts[first]) > SEGMENT_BYTES:
            hashes = _hash_long(texts[first])
            yield first, hashes, np.array([0, len(hashes)])
            first += 1
            continue
        last, size = first, 0
        while last < len(texts) and size + len(texts[last]) <= SEGMENT_BYTES:
            size += len(texts[last]) + 1
            last += 1
        group = texts[first:last] if last > first else texts[first:first + 1]
        hashes, begins = hash_words(b"\n".join(group))
        ends = np.cumsum([len(t) + 1 for t in group])
        yield first, hashes, np.concatenate(([0], np.searchsorted(begins, ends)))
        first += len(group)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` consecutive words, by its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    done, block, step = 0, hashes, 1
    # doubling: `block` holds runs of `step` words, taken where the width's binary form has a one
    while True:
        if width & step:
            out = out * powers(step + 1)[step] + block[done:done + n]
            done += step
        if 2 * step > width:
            return mix(out)
        block = block[:-step] * powers(step + 1)[step] + block[step:]
        step *= 2


def as_long(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's signed 64-bit integers."""
    return x.view(np.int64)
