"""Tests that merges too large to broadcast return exact results without shuffling unaffected rows."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.curate import silver
from tallyhouse.operators import joins, sieves
from tallyhouse.operators.groups import keep_first, keep_last
from tallyhouse.operators.merge import Footprint
from tests.support import candidate, make_df, make_input_df, to_sorted_tuples

KEY_COLUMNS = ["year", "name"]


def measure_max_shuffle_records(df) -> int:
    """Execute the DataFrame and return the maximum number of records written by any shuffle in its plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_records = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            max_records = max(
                max_records, node.metrics().apply("shuffleRecordsWritten").value()
            )
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return max_records


def make_sequential_df(spark, num_rows: int):
    return spark.range(num_rows).select(
        "id", F.lit(2019).alias("year"), F.col("id").cast("string").alias("name")
    )


def test_large_batch_shuffles_only_affected_target_rows(spark, salted):
    target_df = make_sequential_df(spark, 20_000)
    footprint = Footprint.of(target_df.filter("id % 100 = 0"), KEY_COLUMNS, "year")
    matched_df = footprint.matches(target_df.hint("merge"))
    assert 200 <= measure_max_shuffle_records(matched_df) < 1_000
    assert to_sorted_tuples(matched_df, "id") == [
        (row_id,) for row_id in range(0, 20_000, 100)
    ]
    assert footprint.others(target_df).count() == 19_800


@pytest.mark.parametrize("blocks", [1, sieves.MAX_BLOCKS])
def test_lookups_are_exact_with_null_and_duplicate_keys_at_any_bloom_filter_saturation(
    spark, salted, monkeypatch, blocks
):
    monkeypatch.setattr(sieves, "MAX_BLOCKS", blocks)
    null_key_rows = [(-2, None, None), (-4, 2019, None), (-1, None, "2")] * 2
    df = make_sequential_df(spark, 1_000).unionByName(
        make_df(spark, null_key_rows, id="bigint", year="int", name="string")
    )
    lookup_df = df.filter("id % 2 = 0").selectExpr(
        "bigint(year) AS year", "name", "id AS detail"
    )
    lookup = sieves.Lookup.of(lookup_df, KEY_COLUMNS)
    for how in ("left", "left_semi", "left_anti"):
        assert to_sorted_tuples(lookup.join(df, how)) == to_sorted_tuples(
            joins.join_null_safe(df, lookup_df, KEY_COLUMNS, how)
        )


@pytest.mark.parametrize(("keep", "start"), [(keep_first, 0), (keep_last, 10)])
def test_deduplication_shuffles_full_rows_only_for_duplicate_candidates(
    spark, monkeypatch, keep, start
):
    monkeypatch.setattr(sieves, "FEW_ROWS", 0)
    names = [None, *(f"name {i}" for i in range(1_999))]
    duplicate_names = [name and name.upper() for name in names[:10]]
    bronze_df = make_input_df(
        spark, "election_results", map(candidate, names + duplicate_names)
    )
    deduplicated_df = silver.deduplicate_by_candidate(
        bronze_df.selectExpr("*", "1 AS file_id", "result_id - 1 AS row_no"),
        "results",
        keep,
    )
    assert measure_max_shuffle_records(deduplicated_df) < 100
    assert to_sorted_tuples(deduplicated_df, "row_no") == [
        (row_no,) for row_no in range(start, start + 2_000)
    ]
