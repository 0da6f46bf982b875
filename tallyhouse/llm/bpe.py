"""Byte-level byte-pair encoding (BPE) and decoding with a vocabulary of merge ranks.

Each pre-token is a linked list of tokens, initially one per byte. The adjacent pair with the lowest rank is merged
until no ranked pair remains. A priority queue selects the pairs, so a million-byte pre-token takes about as long as a
million bytes of short pre-tokens; scanning for the lowest-ranked pair would be quadratic.
"""

import base64
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.batches import WordEncodingCache, iter_chunks, map_texts
from tallyhouse.llm.rank_queue import RankQueue

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text whose pre-tokens are merged in a single pass over the ranks.
CHUNK_BYTES = 6 * 2**20
IDS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )


def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a vocabulary with one base64 token and its rank per line. Executors don't need the file."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


class MergeTable:
    """Lookup table from a token pair to its merge rank. ``no_rank`` is a sentinel greater than every rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.no_rank = max(ranks.values()) + 1
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = sorted(
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        )
        keys, merge_ranks = zip(*pairs, (2**63 - 1, self.no_rank))
        self._keys = np.array(keys, np.int64)
        self._merged = np.array(merge_ranks, np.int32)

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.int64(left) << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(
            self._keys[indices] == keys, self._merged[indices], self.no_rank
        )


class _TokenLinkedList:
    """Pre-tokens concatenated into one linked list, separated by sentinel nodes that never merge.

    Each node is indexed by the offset of its first byte. ``pair_rank`` is the merge rank of a node and its successor.
    """

    def __init__(self, pre_tokens: list[bytes], table: MergeTable):
        self._table = table
        self._borders = np.cumsum(
            [0, *(len(pre_token) + 1 for pre_token in pre_tokens)]
        )
        self._ids = table.byte_ids[
            np.frombuffer(b" ".join([b"", *pre_tokens, b""]), np.uint8)
        ]
        self._ids[self._borders] = table.no_rank
        self._following = np.arange(1, len(self._ids) + 1, dtype=np.int32)
        self._preceding = self._following - 2
        self.pair_rank = table.rank(self._ids, np.roll(self._ids, -1))

    def next_in_turn(self, rank: int, left: np.ndarray) -> np.ndarray:
        """Select the lowest-ranked pairs that sequential left-to-right BPE would merge consecutively."""
        overlaps = left[1:] == self._following[left[:-1]]
        if overlaps.any():
            indices = np.arange(len(left))
            left = left[
                (indices - np.maximum.accumulate(indices * ~np.append(False, overlaps)))
                % 2
                == 0
            ]
        if len(left) == 1:
            return left
        # If a merge creates a lower-ranked pair, defer the rest of its pre-token. Trained ranks never cause this.
        next_pos = self._following[self._following[left]]
        prev_ids = self._ids[self._preceding[left]]
        prev_ids[1:][next_pos[:-1] == left[1:]] = rank
        preempts = (
            np.minimum(
                self._table.rank(prev_ids, rank),
                self._table.rank(rank, self._ids[next_pos]),
            )
            < rank
        )
        if not preempts.any():
            return left
        last_preempt_pos = np.maximum.accumulate(
            np.append(-1, np.where(preempts, left, -1))
        )[:-1]
        return left[
            last_preempt_pos < self._borders[self._borders.searchsorted(left) - 1]
        ]

    def merge(self, rank: int, left: np.ndarray) -> np.ndarray:
        """Merge the nodes at ``left`` with their successors and return the positions of the new pairs."""
        right = self._following[left]
        next_pos = self._following[right]
        self._ids[left], self._ids[right], self.pair_rank[right] = (
            rank,
            self._table.no_rank,
            self._table.no_rank,
        )
        self._following[left], self._preceding[next_pos] = next_pos, left
        prev_pos = self._preceding[left]
        new_pairs = np.concatenate(
            [left, prev_pos[:1], prev_pos[1:][prev_pos[1:] != left[:-1]]]
        )
        self.pair_rank[new_pairs] = self._table.rank(
            self._ids[new_pairs], self._ids[self._following[new_pairs]]
        )
        return new_pairs

    def id_lists(self) -> pa.ListArray:
        remaining = np.flatnonzero(self._ids != self._table.no_rank)
        return pa.ListArray.from_arrays(
            remaining.searchsorted(self._borders).astype(np.int32), self._ids[remaining]
        )


def merge_pre_tokens(pre_tokens: list[bytes], table: MergeTable) -> pa.ListArray:
    """Return the token ids of each pre-token, merging one rank bucket at a time in a single pass over the queue."""
    tokens = _TokenLinkedList(pre_tokens, table)
    queue = RankQueue(table.no_rank)
    queue.push(tokens.pair_rank, np.arange(len(tokens.pair_rank), dtype=np.int32))
    for rank, positions in queue.drain():
        # An entry is stale if either of its tokens has been merged since it was enqueued.
        valid_pairs = positions[tokens.pair_rank[positions] == rank]
        if len(valid_pairs):
            new_pairs = tokens.merge(rank, tokens.next_in_turn(rank, valid_pairs))
            pending_pairs = np.concatenate(
                [new_pairs, valid_pairs[tokens.pair_rank[valid_pairs] == rank]]
            )
            queue.push(tokens.pair_rank[pending_pairs], pending_pairs)
    return tokens.id_lists()


def _encode_pre_tokens(
    pre_tokens: list[str], ranks: dict[bytes, int], table: MergeTable
) -> pa.ListArray:
    """Encode pre-tokens. An exact vocabulary match maps to a single id, even if no merge sequence produces it."""
    byte_strings = [pre_token.encode() for pre_token in pre_tokens]
    exact_ids = pa.array([*map(ranks.get, byte_strings)], pa.int32())
    singleton_lists = pa.ListArray.from_arrays(
        np.arange(len(byte_strings) + 1, dtype=np.int32), exact_ids
    )
    return pc.if_else(
        exact_ids.is_valid(), singleton_lists, merge_pre_tokens(byte_strings, table)
    )


class _Encoder:
    """Per-task encoder whose cache is created lazily on the executor."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._table = MergeTable(vocabulary.ranks)
        self._pattern = regex.compile(vocabulary.pattern)

    @cached_property
    def _memo(self) -> WordEncodingCache:
        return WordEncodingCache(
            partial(_encode_pre_tokens, ranks=self._ranks, table=self._table)
        )

    def __call__(self, texts: list[bytes]) -> pa.Array:
        pre_tokenize = partial(self._pattern.findall, concurrent=False)
        return self._memo.encode(
            pre_tokenize(text.decode(errors="replace")) for text in texts
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, without truncation or special tokens. Null and empty texts produce no ids.

    Rank ties are broken by merging the leftmost pair first. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return map_texts(
        text, _Encoder(vocabulary), "array<int>", bulky=True, chunk_bytes=CHUNK_BYTES
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )

    def decode_chunk(chunk: pa.Array) -> pa.Array:
        # Copy the chunk, because a slice's ``values`` would include every id in the parent array.
        id_lists = pa.concat_arrays([chunk])
        in_range = pc.and_(
            pc.greater_equal(id_lists.values, 0), pc.less(id_lists.values, len(tokens))
        )
        token_bytes = tokens.take(pc.if_else(in_range, id_lists.values, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                id_lists.offsets, token_bytes, mask=id_lists.is_null()
            ),
            b"",
        )

    @F.arrow_udf("binary")
    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                *map(
                    decode_chunk,
                    iter_chunks(batch, pc.list_value_length(batch), IDS_PER_CHUNK),
                )
            ]
        )

    return decode_batch(ids)
