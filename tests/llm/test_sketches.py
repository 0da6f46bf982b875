"""Tests for document sketches against exact shingle sets."""

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm import jobs, sketches
from tests.llm.support import (
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import make_df, to_records, to_sorted_tuples


def reference_shingle_hashes(text: str) -> set[int]:
    words = text.encode().lower().split()
    starts = range(max(len(words) - 4, 1)) if words else []
    return {
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 5]), 42) >> 1
        for start in starts
    }


def plain_sketch(text: str) -> set[int]:
    return {
        shingle_hash
        for shingle_hash in reference_shingle_hashes(text)
        if shingle_hash < 2**60
    }


def test_document_sketches_keeps_all_hashes_below_threshold(
    spark, odd_corpus, odd_texts
):
    sketches_df = jobs.document_sketches(spark, odd_corpus)
    assert "Exchange" not in get_executed_plan(sketches_df)
    assert {row["doc_id"]: row["sketch"] for row in to_records(sketches_df)} == {
        doc_id: {
            "hashes": sorted(plain_sketch(text or "")),
            "least": min(reference_shingle_hashes(text or ""), default=None),
        }
        for doc_id, text in enumerate(odd_texts)
    }


def test_containment_handles_unequal_text_lengths_and_merged_sketches(spark):
    shared_text = generate_text(1, 1000)
    unique_text = generate_text(2, 1000)
    texts = (
        f"{shared_text} {unique_text}",
        f"{generate_text(3, 50_000)} {shared_text} {generate_text(4, 50_000)}",
        unique_text,
        None,
    )
    df = make_df(
        spark, [texts], essay="string", book="string", rest="string", nothing="string"
    )
    df = df.select(*(sketches.sketch(name).alias(name) for name in df.columns))
    essay_sketch, book_sketch, unique_sketch, empty_sketch = map(F.col, df.columns)
    metrics = df.select(
        sketches.containment(essay_sketch, book_sketch).alias("half"),
        sketches.resemblance(essay_sketch, book_sketch).alias("little"),
        sketches.containment(
            essay_sketch, sketches.merge(book_sketch, unique_sketch)
        ).alias("whole"),
        (sketches.merge(essay_sketch, empty_sketch) == essay_sketch).alias("unchanged"),
        sketches.containment(empty_sketch, book_sketch).alias("unknown"),
    ).first()
    assert metrics.half == pytest.approx(0.5, abs=0.1)
    assert metrics.little < 0.02 and metrics.whole > 0.98
    assert metrics.unchanged and metrics.unknown is None


def test_texts_without_sampled_hashes_fall_back_to_minimum_hash(spark):
    assert not plain_sketch("x") | plain_sketch("y")
    pairs = [
        (1, None, ""),
        (1, None, ""),
        (2, "x", "X"),
        (3, "x", "y"),
        (4, "x", generate_text(1)),
        (None, generate_text(1), generate_text(1)),
    ]
    df = with_clashing_columns(
        make_df(spark, pairs, doc_id="int", text="string", other="string")
    )
    similarity_df = sketches.compare_texts(
        df.withColumn("near_other", F.lit("clash")), "text", ["other"]
    )
    expected = [
        (None, 1, 1),
        (1, 1, None),
        (1, 1, None),
        (2, 1, None),
        (3, 0, None),
        (4, 0, None),
    ]
    assert (
        to_sorted_tuples(similarity_df, "doc_id", "near_other", "share_in_other")
        == expected
    )


def test_containment_in_merged_matches_union_of_sketches(spark, salted):
    def make_sketches_df(rows):
        return with_clashing_columns(make_documents_df(spark, rows)).withColumn(
            "sketch", sketches.sketch("text")
        )

    corpus = [generate_text(1, 500), generate_text(2, 500), generate_text(2, 500), ""]
    queries = [
        (n, f"{corpus[0]} {corpus[1][:900]} {generate_text(n, 20 * n)}")
        for n in range(3, 40)
    ]
    corpus_hashes = set().union(*map(plain_sketch, corpus))
    expected = [
        (n, len(plain_sketch(text) & corpus_hashes) / len(plain_sketch(text)))
        for n, text in queries
    ]
    containment_df = sketches.containment_in_merged(
        make_sketches_df([(None, None), *queries, queries[0]]),
        make_sketches_df(enumerate(corpus)),
    )
    assert to_sorted_tuples(containment_df) == [(None, None), *expected]
