"""Hash all words of a text at once in numpy."""

from __future__ import annotations

import numpy as np

#: An odd factor has an inverse modulo 2**64, so the hash of a word can be taken from sums over the whole text.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Texts are read in pieces of about this many bytes, cut between words.
PIECE = 1 << 18

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, remembered for the longest piece seen."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, PIECE + 1024), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in the ascending array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def hash_words(data: bytes, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, byte positions) of the maximal runs of bytes that ``is_word`` (256 booleans) marks."""
    hashes, places, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + PIECE)
        while end < len(data) and is_word[data[end]]:
            end += 1
        piece = np.frombuffer(data, dtype=np.uint8, count=end - at, offset=at)
        inside = np.concatenate([[False], is_word[piece], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum((piece + np.uint64(1)) * powers(FACTOR, len(piece))[: len(piece)])])
        hashes.append(scrambled((sums[ends] - sums[starts]) * powers(INVERSE, len(piece) + 1)[starts]))
        places.append(starts + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; none if there are fewer words."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(FACTOR) + words[i : i + count]
    return scrambled(total)
