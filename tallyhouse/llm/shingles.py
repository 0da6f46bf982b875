"""Hashing of word shingles (overlapping word n-grams)."""

from itertools import islice, repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so every hash can be reproduced in SQL.
SEED = 42


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return the unsigned XXH64 of each shingle of ``size`` space-joined words, in order and including duplicates.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``size`` words yields
    one shingle; a text with no words yields none.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(size, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
