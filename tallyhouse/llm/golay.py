"""Fuzzy keys based on the binary Golay code. Fingerprints within Hamming distance 4 always share a key.

The code is perfect: each 23-bit word decodes to a unique codeword within distance 3, which has a 12-bit index.
A fingerprint is split into three segments. If four bits differ, some pair of segments contains at most two of them,
so one bit flip in each fingerprint makes that pair equal. The keys of a segment pair are therefore its two indices,
both unmodified and after any single bit flip. Flips mostly yield duplicate indices, leaving about 29 26-bit keys.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# A word at Hamming distance 3 from its codeword is at distance 4 from exactly five other codewords.
NUM_NEIGHBOURS = 5


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def _build_index_deltas() -> np.ndarray:
    """Build per-syndrome XOR masks mapping a word's high bits to its index and those reachable by one bit flip."""
    masks = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(masks, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    deltas = errors >> CHECK_BITS
    flipped = (
        masks ^ errors[_compute_syndromes(errors[:, None] ^ masks)]
    ) >> CHECK_BITS
    neighbours = [
        sorted(set(row) - {d}) or [d] * NUM_NEIGHBOURS
        for d, row in zip(deltas.tolist(), flipped.tolist())
    ]
    return np.column_stack([deltas, neighbours]).astype(np.int32)


_INDEX_DELTAS = _build_index_deltas()


def find_neighbour_indices(words: np.ndarray) -> np.ndarray:
    """Return each word's codeword index and five neighbouring indices, repeating its own if it has no neighbours."""
    return (words >> CHECK_BITS)[:, None] ^ _INDEX_DELTAS[_compute_syndromes(words)]


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each 64-bit fingerprint's distinct keys, and the key count per fingerprint."""
    indices = [
        find_neighbour_indices(fingerprints >> offset & (1 << width) - 1)
        for offset, width in SEGMENTS
    ]
    columns = []
    for table_id, (left, right) in enumerate(combinations(indices, 2)):
        high_bits = (table_id << INDEX_BITS | left) << INDEX_BITS
        columns += [high_bits | right[:, :1], high_bits[:, :1] | right[:, 1:]]
    keys = np.sort(np.hstack(columns), axis=1).astype(np.int32)
    is_distinct = np.diff(keys, prepend=-1) != 0
    return keys[is_distinct], is_distinct.sum(axis=1)
