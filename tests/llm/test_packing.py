"""Tests comparing sequence packing with whole-document tokenization."""

import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import jobs
from tallyhouse.llm.packing import split_power_of_two_pieces, pack_documents
from tests.llm.support import (
    make_documents_df,
    get_tokenizer_path,
    with_clashing_columns,
)
from tests.support import to_records, to_sorted_tuples


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(jobs.PACKING_TOKENIZER)


def encode_token_ids(tokenizer_path: str, texts: list[str | None]) -> list[bytes]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        struct.pack(f"<{len(encoding) + 1}I", *encoding.ids, 2)
        for encoding in encodings
    ]


def test_splits_into_full_sequences_and_power_of_two_remainders():
    assert list(split_power_of_two_pieces(8192 + 11, 4096)) == [
        (0, 4096),
        (4096, 4096),
        (8192, 8),
        (8200, 2),
        (8202, 1),
    ]
    assert list(split_power_of_two_pieces(4096, 4096)) == [(0, 4096)]


def test_job_assigns_each_token_to_one_unpadded_sequence(
    spark, odd_corpus, odd_texts, path
):
    expected = encode_token_ids(path, odd_texts)
    token_counts = defaultdict(int)
    pieces = sorted(
        to_records(jobs.packed_sequences(spark, odd_corpus)),
        key=lambda piece: piece["start"],
    )
    for piece in pieces:
        token_ids, start, length = (
            expected[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert (start, piece["offset"], piece["doc_tokens"]) == (
            token_counts[piece["doc_id"]],
            0,
            len(token_ids) // 4,
        )
        assert length.bit_count() == 1 and length <= 4096
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[4 * start : 4 * (start + length)]
        )
        token_counts[piece["doc_id"]] += length
    assert token_counts == {
        doc_id: len(token_ids) // 4 for doc_id, token_ids in enumerate(expected)
    }
    lengths = {piece["sequence_id"]: piece["length"] for piece in pieces}
    assert [lengths[sequence_id] for sequence_id in sorted(lengths)] == sorted(
        piece["length"] for piece in pieces
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_random_text_matches_whole_document_tokenization(spark, path, by_word):
    rng = random.Random(3)
    alphabet = [*map(chr, range(256)), *"ab ,.'s" * 25, *"İΣ\u0301\u0338\u2003"]
    texts = ["".join(rng.choices(alphabet, k=400)) for _ in range(200)]
    actual = defaultdict(bytes)
    pieces_df = pack_documents(
        make_documents_df(spark, enumerate(texts)), path, 2, 64, by_word
    )
    for doc_id, _, token_ids in to_sorted_tuples(pieces_df, "doc_id", "start", "ids"):
        actual[doc_id] += token_ids
    assert actual == dict(enumerate(encode_token_ids(path, texts)))


def test_output_is_partitioned_by_length_and_keeps_duplicates_and_null_ids(
    spark, path, tmp_path
):
    df = with_clashing_columns(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)])
    )
    pieces_df = pack_documents(df, path, 2, folder=str(tmp_path / "out"))
    assert to_sorted_tuples(pieces_df, "doc_id", "start", "length") == [
        (None, 0, 1),
        (1, 0, 2),
        (1, 0, 2),
        (1, 2, 1),
        (1, 2, 1),
    ]
    assert pieces_df.select("sequence_id").distinct().count() == 5
    assert {partition_dir.name for partition_dir in tmp_path.glob("out/length=*")} == {
        "length=1",
        "length=2",
    }


def test_max_length_must_be_power_of_two(spark, path):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(make_documents_df(spark, []), path, 2, max_length=1000)
