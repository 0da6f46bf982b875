"""Verify that streaming output matches a full rebuild regardless of input batching, ordering or replay."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.crosscheck import build_duckdb_sql
from tallyhouse.ingest.jobs import land_files
from tallyhouse.operators import sieves
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.schemas import BRONZE_RESULTS, GOLD_CANDIDATES, SILVER_RESULTS
from tallyhouse.streaming import jobs, streams
from tallyhouse.warehouse import Table
from tests.support import (
    add_input,
    assert_same_rows,
    candidate,
    make_csv_file_row,
    read_input,
    run_duckdb,
    to_sorted_tuples,
    write_inputs,
)

RESULT_HEADER = "Year,State_Name,Constituency_Name,Candidate,Position"


def split_input_randomly(
    data_dir: str, table_name: str
) -> tuple[list[dict], list[dict]]:
    rows = read_input(data_dir, table_name)
    random.Random(1).shuffle(rows)
    return rows[::2], rows[1::2]


@pytest.fixture
def stop_after_writing(monkeypatch):
    """Return a helper that runs a stream and fails it after it writes a given table, before the batch commits."""

    def run_until_failure(run_stream, spec) -> None:
        original_save = Table._save

        def save_then_fail(table, *args):
            original_save(table, *args)
            if table.spec is spec:
                raise OSError("made-up stop")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up stop"
        ):
            patch.setattr(Table, "_save", save_then_fail)
            run_stream()

    return run_until_failure


@pytest.mark.parametrize(
    ("name", "spec"),
    [
        ("stream_silver_results", SILVER_RESULTS),
        ("stream_quality_by_file", streams.FILE_QUALITY),
        ("stream_party_standings", SILVER_RESULTS),
    ],
)
def test_batches_and_restarts_do_not_change_the_result(
    spark, data_dir, tmp_path, warehouse, stop_after_writing, name, spec
):
    splits = {
        table: split_input_randomly(data_dir, table)
        for table in ("election_results", "candidate_affidavits")
    }
    first_batch = {table: rows for table, (rows, _) in splits.items()}
    input_dir = write_inputs(
        tmp_path,
        census_districts=read_input(data_dir, "census_districts"),
        **first_batch,
    )
    run_stream = partial(getattr(jobs, name), spark, input_dir, warehouse.root)
    run_stream()
    for table, (_, rows) in splits.items():
        add_input(tmp_path, table, rows)
    stop_after_writing(run_stream, spec)
    assert_same_rows(run_stream(), run_duckdb(data_dir, build_duckdb_sql(name)))


def test_superseded_row_is_retracted_from_standings(
    spark, tmp_path, warehouse, stop_after_writing
):
    input_dir = write_inputs(
        tmp_path,
        election_results=[
            candidate("A", year=year, position=1, result_id=year)
            for year in (2009, 2014, 2019)
        ],
        candidate_affidavits=[
            candidate("A", year=year, party="X", affidavit_id=year)
            for year in (2009, 2014, 2019)
        ],
    )
    run_stream = partial(jobs.stream_party_standings, spark, input_dir, warehouse.root)
    assert to_sorted_tuples(run_stream(), "year", "wins") == [
        (2009, 1),
        (2014, 1),
        (2019, 1),
    ]
    add_input(tmp_path, "election_results", [candidate("a", year=2014, position=2)])
    add_input(
        tmp_path, "candidate_affidavits", [candidate("A Winner", year=2019, party=None)]
    )
    stop_after_writing(run_stream, GOLD_CANDIDATES)
    assert to_sorted_tuples(run_stream()) == [
        (2009, "X", 1, 1, 100.0),
        (2014, "X", 1, 0, 0.0),
    ]
    assert to_sorted_tuples(
        warehouse.read(GOLD_CANDIDATES), "affidavit_id", "result_id"
    ) == [(1, 2019), (2009, 2009), (2014, 1)]


def test_landed_file_propagates_through_chained_streams(spark, tmp_path, warehouse):
    input_dir = write_inputs(tmp_path, candidate_affidavits=[candidate("A", party="X")])
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "lok_sabha.csv").write_text(
        f"{RESULT_HEADER}\n2019,Alpha,Seat,A,1\n"
    )
    land_files(spark, input_dir, warehouse.root, folder=str(tmp_path / "inbox"))
    jobs.stream_ingest_results(spark, input_dir, warehouse.root)
    assert to_sorted_tuples(
        jobs.stream_party_standings(spark, input_dir, warehouse.root)
    ) == [(2019, "X", 1, 1, 100.0)]


def test_late_file_supersedes_higher_file_ids_but_not_seed_rows(
    spark, tmp_path, warehouse, stop_after_writing
):
    def make_results_file(file_id: int, position: int) -> dict:
        lines = [
            f"2019,Alpha,Seat,{name},{rank}"
            for rank in (position, 9)
            for name in ("Start", "New")
        ]
        return make_csv_file_row(
            "lok_sabha.csv", RESULT_HEADER, *lines, file_id=file_id
        )

    affidavit_file = make_csv_file_row(
        "affidavits.csv",
        "year,constituency_name,candidate_name,party",
        "2019,Seat,New,Y",
        file_id=6,
    )
    input_dir = write_inputs(
        tmp_path,
        election_results=[candidate("Start", position=2)],
        candidate_affidavits=[candidate("Start", party="X")],
        landed_files=[make_results_file(5, position=3), affidavit_file],
    )
    run_stream = partial(
        jobs.stream_deliveries_to_gold,
        spark,
        input_dir,
        warehouse.root,
        files_per_batch=1,
    )
    assert to_sorted_tuples(run_stream(), "party", "candidates", "wins") == [
        ("X", 1, 0),
        ("Y", 1, 0),
    ]
    add_input(tmp_path, "landed_files", [make_results_file(-3, position=1)])
    add_input(tmp_path, "landed_files", [make_results_file(4, position=4)])
    stop_after_writing(run_stream, SILVER_RESULTS)
    assert to_sorted_tuples(run_stream(), "party", "candidates", "wins") == [
        ("X", 1, 0),
        ("Y", 1, 1),
    ]
    assert warehouse.table(BRONZE_RESULTS).count() == 13


def test_large_batch_updates_gold_without_shuffling_unaffected_candidates(
    spark, tmp_path, warehouse, salted, monkeypatch
):
    names = [f"Name {i}" for i in range(2_000)]
    input_dir = write_inputs(
        tmp_path,
        election_results=[candidate(name, position=2) for name in names],
        candidate_affidavits=[candidate(name, party="X") for name in [*names, "New"]],
        landed_files=[
            make_csv_file_row(
                "lok_sabha.csv",
                RESULT_HEADER,
                "2019,Alpha,Seat,New,1",
                "2019,Alpha,Seat,Name 1,1",
            )
        ],
    )
    shuffled_row_counts = []

    def join_spy(filtered_df, *args):
        shuffled_row_counts.append(filtered_df.count())
        return join_null_safe(filtered_df, *args)

    monkeypatch.setattr(sieves, "join_null_safe", join_spy)
    assert to_sorted_tuples(
        jobs.stream_deliveries_to_gold(spark, input_dir, warehouse.root)
    ) == [(2019, "X", 2_001, 1, 0.05)]
    assert 0 < max(shuffled_row_counts) < 10
