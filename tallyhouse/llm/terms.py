"""Hashed term features for a text: words, stems, and an extra indicator term for each frequent word or stem.

Stems let a model recognise inflections not seen in training. The high-frequency indicators let it distinguish a text
that uses a word repeatedly from a long text that happens to contain it.
"""

import string
from collections import Counter

import numpy as np
from xxhash import xxh32_intdigest

# Stems are word prefixes in this length range, which keeps stemming language-independent.
SHORTEST_STEM, LONGEST_STEM = 4, 8
# A term is frequent if it occurs at least twice and accounts for at least this fraction of the text's words.
TERM_FREQUENCY_THRESHOLD = 0.005

_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Common non-ASCII punctuation.
_TYPOGRAPHIC_MARKS = "‘’“”„«»–—…¡¿"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_POWERS = np.full(LONGEST_STEM, _HASH_MULTIPLIER).cumprod()


def _words(text: bytes) -> list[str]:
    lowered = text.translate(_PUNCTUATION_TO_SPACES).decode(errors="replace").lower()
    for mark in _TYPOGRAPHIC_MARKS:
        lowered = lowered.replace(mark, " ")
    return lowered.split()


def _to_negative_int32(hashes: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit hashes to negative 32-bit integers using their high bits."""
    return ~(hashes >> np.uint64(33)).astype(np.int32)


def _hash_stems(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the polynomial hash of every stem and the index of the word it came from."""
    code_points = (
        np.array(words, f"U{LONGEST_STEM}").view(np.uint32).reshape(-1, LONGEST_STEM)
    )
    word_indices, length_offsets = code_points[:, SHORTEST_STEM - 1 :].nonzero()
    prefix_hashes = (code_points * _HASH_POWERS).cumsum(axis=1)
    return (
        _to_negative_int32(
            prefix_hashes[word_indices, length_offsets + SHORTEST_STEM - 1]
        ),
        word_indices,
    )


def term_hashes(text: bytes) -> np.ndarray:
    """Return sorted 32-bit hashes of the full text's distinct terms. Only whole-word hashes are non-negative."""
    word_counter = Counter(_words(text))
    words = list(word_counter)
    word_counts = np.fromiter(word_counter.values(), np.int64, len(word_counter))
    word_hashes = (
        np.fromiter(map(xxh32_intdigest, map(str.encode, words)), np.uint32, len(words))
        >> 1
    )
    stem_hashes, word_indices = _hash_stems(words)
    terms, term_indices = np.unique(
        np.concatenate([word_hashes.view(np.int32), stem_hashes]), return_inverse=True
    )
    term_counts = np.bincount(
        term_indices, np.concatenate([word_counts, word_counts[word_indices]])
    )
    frequent_terms = terms[
        term_counts >= max(2, TERM_FREQUENCY_THRESHOLD * word_counts.sum())
    ]
    return np.sort(
        np.concatenate(
            [
                terms,
                _to_negative_int32(frequent_terms.view(np.uint32) * _HASH_MULTIPLIER),
            ]
        )
    )


def find_term_indices(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of ``terms`` present in ``hashes``. Both must be sorted; the larger is binary-searched."""
    if len(terms) < len(hashes):
        return np.flatnonzero(
            hashes.take(hashes.searchsorted(terms), mode="clip") == terms
        )
    indices = terms.searchsorted(hashes)
    return indices[terms.take(indices, mode="clip") == hashes]
