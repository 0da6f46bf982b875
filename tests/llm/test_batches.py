"""Tests for batching texts into Python UDFs and running corpus jobs from the CLI."""

import pyarrow as pa

from tallyhouse import cli
from tallyhouse.llm import jobs
from tallyhouse.llm.batches import BATCH_BYTES, BATCH_SETTING, map_texts
from tests.llm.support import make_documents_df
from tests.support import to_sorted_tuples


def test_map_texts_limits_chunk_size_without_splitting_texts(spark):
    def measure_sizes(texts: list[bytes]) -> pa.Array:
        return pa.array([[len(text), sum(map(len, texts[1:]))] for text in texts])

    df = make_documents_df(
        spark, enumerate([None, "é" * 500, *["x" * 30] * 50])
    ).coalesce(1)
    actual = [
        sizes
        for (sizes,) in to_sorted_tuples(
            df.select(
                map_texts("text", measure_sizes, "array<bigint>", chunk_bytes=100)
            )
        )
    ]
    assert [size for size, _ in actual] == [0, *[30] * 50, 1000]
    assert max(tail_bytes for _, tail_bytes in actual) <= 100


def test_map_texts_sets_batch_size_only_when_unset(spark):
    spark.conf.set(BATCH_SETTING, "12345")
    map_texts("text", pa.array, "binary")
    assert spark.conf.get(BATCH_SETTING) == "12345"
    spark.conf.unset(BATCH_SETTING)
    map_texts("text", pa.array, "binary")
    assert spark.conf.get(BATCH_SETTING) == str(BATCH_BYTES)


def test_corpus_job_runs_from_cli(spark, odd_corpus, odd_texts, tmp_path):
    output_path = str(tmp_path / "licenses")
    assert (
        cli.main(
            ["document_licenses", "--data-dir", odd_corpus, "--output", output_path],
            cli.discover_jobs(jobs),
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == len(odd_texts)
