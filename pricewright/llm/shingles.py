"""Hashes of the words and word n-grams of whole texts, with numpy."""

from __future__ import annotations

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits; no two numbers meet."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: A random number for each byte, 0 for spaces; and powers of an odd number with their inverses.
_BYTES = np.where(SPACES, np.uint64(0), mix(np.arange(1, 257, dtype=np.uint64) * _ODD))
_powers = _inverses = np.ones(1, np.uint64)


def _powers_of(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, in order.  Words are runs of characters other than ASCII
    white space, with A-Z lower-cased."""
    return place_words(text)[0]


def place_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and where it starts in the text's UTF-8 bytes."""
    global _powers, _inverses
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    n = len(raw)
    if len(_powers) < n:
        _powers = _powers_of(int(_ODD), 2 * n)
        _inverses = _powers_of(pow(int(_ODD), -1, 1 << 64), 2 * n)
    space = SPACES[raw]
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if n and not space[0]:
        first = np.concatenate([[0], first])
    if not len(first):
        return np.zeros(0, np.uint64), first
    # Byte i of the text counts ODD ** i times; divided by ODD ** start, a word's sum is its own.
    sums = np.add.reduceat(_BYTES[raw] * _powers[:n], first)
    return mix(sums * _inverses[first]), first


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n words in a row; of the whole sequence if it is shorter."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * _ODD + words[k:len(words) - n + 1 + k]
    return mix(total + np.uint64(n))


def shingle_set(text: str, n: int) -> np.ndarray:
    """The distinct n-word shingles of a text as sorted hashes of 48 bits."""
    found = np.sort(ngram_hashes(word_hashes(text), n) >> np.uint64(16))
    new = np.ones(len(found), bool)
    np.not_equal(found[1:], found[:-1], out=new[1:])
    return found[new]
