"""Tests for document sampling: row selection and scan cost."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.samples import SampleLimits, sample_documents
from tests.support import to_sorted_tuples


def make_sequential_documents(spark, stop: int, step: int = 1):
    return spark.range(0, stop, step, 3).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )


@pytest.mark.parametrize(
    "step", [1, 50], ids=["every id has a text", "few ids have one"]
)
def test_sample_selects_documents_with_lowest_id_hashes(spark, step):
    docs_df = make_sequential_documents(spark, 20_000, step)
    eligible_df = make_sequential_documents(spark, 20_000).select("doc_id")
    expected = sorted(docs_df.select(F.xxhash64("doc_id"), "doc_id", "text").collect())[
        :30
    ]
    sample_df = sample_documents(docs_df, SampleLimits(rows=30), eligible_df)
    assert sorted(sample_df.select("draw", "doc_id", "text").collect()) == expected


def test_sampling_scans_documents_once(spark):
    docs_df = make_sequential_documents(spark, 5000)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    sample_df = sample_documents(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        SampleLimits(rows=100),
        docs_df.select("doc_id"),
    )
    assert (len(to_sorted_tuples(sample_df)), rows_read.value) == (100, 5000)
