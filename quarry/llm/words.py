"""Word splitting on UTF-8 bytes, shared by the text operators.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
Working on bytes keeps every other letter as it is and needs one table lookup per byte.
"""

from __future__ import annotations

import numpy as np
import xxhash


def _folded(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80 or char.isdigit() or char.islower():
        return byte
    return ord(char.lower()) if char.isupper() else ord(" ")


FOLD = bytes(_folded(b) if b < 0x80 else b for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text in order; none for a null or empty text."""
    return text.translate(FOLD).split() if text else []


def word_hashes(text_words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text_words), np.uint64, len(text_words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is as good as random."""
    v = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return v ^ (v >> np.uint64(33))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; a shorter text is one shingle."""
    n = len(hashes)
    if n == 0:
        return hashes
    size = min(size, n)
    total = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:n - size + 1 + i]
    return mixed(total)
