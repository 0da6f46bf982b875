"""Tests comparing byte-level BPE with tiktoken and a naive reference implementation."""

import hashlib
import heapq
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe, jobs
from tallyhouse.llm.batches import WordEncodingCache, to_list_array
from tallyhouse.llm.rank_queue import RankQueue
from tests.llm.support import (
    make_documents_df,
    get_executed_plan,
    get_tokenizer_path,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(get_tokenizer_path(jobs.BYTE_VOCABULARY))


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def reference_bpe_encode(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in word]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("ranks", [1, 64, 65, 300_000])
def test_rank_queue_matches_heap_order_with_interleaved_pushes(ranks):
    rng = random.Random(ranks)
    queue = RankQueue(ranks)
    heap = []

    def push(size: int):
        entries = [
            (rng.choice([0, ranks - 1, rng.randrange(ranks)]), rng.randrange(50))
            for _ in range(size)
        ]
        queue.push(*np.array([*entries, (ranks, 0)]).T)
        for entry in entries:
            heapq.heappush(heap, entry)

    push(300)
    for rank, positions in queue.drain():
        assert [(rank, position) for position in positions] == [
            heapq.heappop(heap) for _ in positions
        ]
        push(rng.random() < 0.6)
    assert not heap


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("abc", min_size=1), max_size=5),
)
def test_merges_match_reference_for_any_rank_order(tokens, words):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    words = [word.encode() for word in words]
    merged = bpe.merge_pre_tokens(words, bpe.MergeTable(ranks))
    assert merged.to_pylist() == [reference_bpe_encode(word, ranks) for word in words]


def test_long_pre_token_merges_left_to_right():
    ranks = BYTE_RANKS | {b"aa": 256, b"aaaa": 257}
    merged = bpe.merge_pre_tokens([b"a" * 400_003], bpe.MergeTable(ranks))
    assert merged.to_pylist() == [[257] * 100_000 + [256, 97]]


def test_job_matches_tiktoken_and_round_trips_text(
    spark, odd_corpus, odd_texts, vocabulary
):
    encoder = make_tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in enumerate(odd_texts):
        token_ids = encoder.encode_ordinary(text or "")
        digests = {
            "ids_sha256": ",".join(map(str, token_ids)),
            "decoded_sha256": text or "",
        }
        digests = {
            name: hashlib.sha256(value.encode()).hexdigest()
            for name, value in digests.items()
        }
        expected.append({"doc_id": doc_id, "n_tokens": len(token_ids), **digests})
    result_df = jobs.token_round_trips(spark, odd_corpus)
    assert_same_rows(result_df, expected)
    assert "Exchange" not in get_executed_plan(result_df)


def test_pre_tokenization_matches_tiktoken_across_unicode_ranges(spark, vocabulary):
    texts = [
        " ".join(f"a{chr(c)}{chr(c)} 1{chr(c)}" for c in range(start, start + 0x200))
        for start in (0, 0x2000, 0x3000)
    ]
    df = with_clashing_columns(
        make_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    )
    encoder = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, encoder.encode_ordinary(texts[doc_id])) for doc_id in (0, 0, 1, 2)
    ]
    assert (
        to_sorted_tuples(
            df.withColumn("ids", bpe.encode("text", vocabulary)), "doc_id", "ids"
        )
        == expected
    )


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [256], [-1], [33]]
    df = make_df(spark, enumerate(token_id_lists), n="int", ids="array<int>")
    decoded_df = df.select("n", bpe.decode("ids", bpe.Vocabulary(BYTE_RANKS)))
    assert [text for _, text in to_sorted_tuples(decoded_df)] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
        b"!",
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_cache_eviction_does_not_change_results():
    cache = WordEncodingCache(
        lambda words: to_list_array(
            [np.array([*word.upper()]) for word in words], np.int32
        ),
        capacity=1,
    )
    assert cache.encode([[b"a", b"b", b"a"], []]).to_pylist() == [[*b"ABA"], []]
    assert cache.encode([[b"b", b"c"]]).to_pylist() == [[*b"BC"]]
