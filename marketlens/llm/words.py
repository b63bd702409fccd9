"""Word and shingle hashes of many texts at once, computed over their bytes.

A word is a longest run of letters and digits of the lower-cased text (and of any
character outside ASCII). Equal words have equal hashes on every machine.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
#: Bytes hashed at a time; longer texts are cut between words.
SLICE = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_POWERS = {"up": _powers(_FACTOR, 1), "down": _powers(_FACTOR, 1)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_slice(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word: a polynomial of its bytes, from prefix sums."""
    if len(_POWERS["up"]) < len(data):
        size = max(len(data), 2 * SLICE)
        _POWERS["up"] = _powers(_FACTOR, size)
        _POWERS["down"] = _powers(pow(_FACTOR, -1, 1 << 64), size)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _POWERS["up"][:len(data)], out=sums[1:], dtype=np.uint64)
    return mixed((sums[ends] - sums[starts]) * _POWERS["down"][starts]), starts


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the index of its first word.

    The second array has one more entry than there are texts: the number of words.
    """
    return coded_word_hashes([t.lower().encode("utf-8", "replace") for t in texts])


def coded_word_hashes(coded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes``, for texts in UTF-8 whose letters already have the wanted case."""
    begins = np.concatenate([[0], np.cumsum([len(c) + 1 for c in coded])]).astype(np.int64)
    data = np.frombuffer(b" ".join(coded) + b" ", np.uint8)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        while end < len(data) and _IS_WORD[data[end]]:
            end += 1
        found, where = _hash_slice(data[at:end])
        hashes.append(found)
        starts.append(where + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray,
                   size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the text each belongs to.

    A text with fewer words has one shingle of them all; one without has none.
    """
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words))
    left = np.repeat(firsts[1:], counts) - place
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = words.copy()
    for i in range(1, size):
        following = padded[i:i + len(words)]
        total = mixed(total) + np.where(left > i, following, np.uint64(0))
    whole = (left >= size) | (place == np.repeat(firsts[:-1], counts))
    return mixed(total)[whole], owner[whole]
