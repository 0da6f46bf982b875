"""Tests for bronze ingestion: parity with a Python reference, and what is stored, skipped and reported."""

import csv
import io
import logging
import random

import pytest

from tallyhouse.errors import JobFailedError
from tallyhouse.ingest import jobs
from tallyhouse.ingest.bronze import OVERLONG_RECORDS
from tallyhouse.schemas import BRONZE_RESULTS
from tests.support import (
    add_input,
    make_csv_file_row,
    to_records,
    to_sorted_tuples,
    write_inputs,
)


@pytest.fixture
def small_splits(spark):
    """Force Spark to split even small files into multiple input partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2001")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_ingest_path_loads_rows_exactly_once_across_input_splits(
    spark, tmp_path, empty_data_dir, warehouse, small_splits
):
    names = [
        [f'"two\n\nlines, ""{n}""\n"', f'5" {n}', f'"{n},\n"', "René"][n % 4]
        for n in range(3000)
    ]
    content = (
        "Votes,Candidate\r\n\r\n"
        + "".join(f"{n},{name}\r\n" for n, name in enumerate(names))
        + "1,2,3"
    )
    path = tmp_path / "lok_sabha.csv"
    path.write_bytes(b"\xef\xbb\xbf" + content.encode("latin-1"))
    for _ in range(2):
        summary_df = jobs.ingest_path(
            spark, empty_data_dir, warehouse.root, path=str(path)
        )
        assert to_sorted_tuples(summary_df.drop("path")) == [
            (1, path.name, "results", "latin-1", 3001, 1, 3000, sum(range(3000)))
        ]
    expected = [
        (int(votes) + 1, name)
        for votes, name in list(csv.reader(io.StringIO(content, newline="")))[2:-1]
    ]
    assert (
        to_sorted_tuples(warehouse.read(BRONZE_RESULTS), "row_no", "candidate_name")
        == expected
    )
    with pytest.raises(FileNotFoundError, match="no file or folder"):
        jobs.ingest_path(spark, empty_data_dir, path=str(tmp_path / "absent"))


def test_unbalanced_quotes_do_not_fail_ingestion(spark, tmp_path):
    # Synthetic, intentionally malformed CSV.
    malformed_file = make_csv_file_row(
        "lok_sabha_1.csv", "Candidate,Votes", '"A"B"",C,1', '"Open,2', "Next,3", '"'
    )
    input_dir = write_inputs(
        tmp_path,
        landed_files=[
            malformed_file,
            make_csv_file_row("lok_sabha_2.csv", "Votes", "4"),
        ],
    )
    assert to_sorted_tuples(
        jobs.ingest_election_files(spark, input_dir).filter("file_id = 2"), "votes"
    ) == [(4,)]


def test_appends_results_once_in_order_with_lineage(
    spark, tmp_path, warehouse, caplog, uncoalesced
):
    large_file = make_csv_file_row(
        "lok_sabha_1.csv",
        "Votes,Party Type",
        *(f"{n},x" for n in range(900)),
        "too,many,fields",
    )
    input_dir = write_inputs(tmp_path, landed_files=[large_file])
    jobs.ingest_election_files(spark, input_dir, warehouse.root)
    add_input(
        tmp_path,
        "landed_files",
        [make_csv_file_row("lok_sabha_2.csv", "Votes", "900", file_id=2)],
    )
    with caplog.at_level(logging.INFO, "tallyhouse"):
        jobs.ingest_election_files(spark, input_dir, warehouse.root)

    stored = sorted(
        to_records(warehouse.read(BRONZE_RESULTS)), key=lambda row: row["result_id"]
    )
    assert [row["votes"] for row in stored] == list(range(901))
    assert len({row["result_id"] for row in stored}) == 901
    assert (
        stored[0]["unlisted_columns"] == [("party_type", "x")]
        and "party_type" in caplog.text
    )
    assert stored[0]["loaded_at"] < stored[-1]["loaded_at"]
    assert "1 rows loaded, 901 rows in all" in caplog.text
    assert to_sorted_tuples(warehouse.read(OVERLONG_RECORDS), "row_no", "cells") == [
        (901, ["too", "many", "fields"])
    ]


def test_explicit_file_name_bypasses_name_matching(spark, tmp_path):
    files = [
        make_csv_file_row("export.txt", "Name", "Asha"),
        make_csv_file_row("affidavits.csv", "Name", "Other"),
    ]
    input_dir = write_inputs(tmp_path, landed_files=files)
    assert to_sorted_tuples(
        jobs.ingest_affidavit_files(spark, input_dir, file_name="export.txt"),
        "candidate_name",
    ) == [("Asha",)]
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        jobs.ingest_census_files(spark, input_dir, file_name="absent.csv")


def test_unrecognised_csv_defaults_to_results_unless_results_file_exists(
    spark, tmp_path
):
    input_dir = write_inputs(
        tmp_path,
        landed_files=[
            make_csv_file_row("export.csv"),
            make_csv_file_row("notes.txt"),
            make_csv_file_row("pca.csv"),
        ],
    )
    kinds = to_sorted_tuples(
        jobs.landed_file_catalog(spark, input_dir), "file_id", "kind"
    )
    assert kinds == [(1, "results"), (2, None), (3, "census")]
    add_input(tmp_path, "landed_files", [make_csv_file_row("lok_sabha.csv", file_id=4)])
    assert to_sorted_tuples(
        jobs.landed_file_catalog(spark, input_dir).filter("kind = 'results'"), "file_id"
    ) == [(4,)]


def test_land_files_skips_already_landed_files(
    spark, tmp_path, empty_data_dir, warehouse
):
    inbox = tmp_path / "in box"
    (inbox / "later").mkdir(parents=True)
    (inbox / "lok sabha.csv").write_bytes("Candidate\nRené\n".encode("latin-1"))
    assert to_sorted_tuples(
        jobs.land_files(spark, empty_data_dir, warehouse.root, folder=str(inbox)),
        "file_id",
    ) == [(1,)]
    (inbox / "later" / "lok_sabha.csv").write_text("Candidate\nAsha\n")
    assert to_sorted_tuples(
        jobs.land_files(spark, empty_data_dir, warehouse.root, folder=str(inbox)),
        "file_id",
    ) == [(2,)]
    loaded_df = jobs.ingest_election_files(spark, empty_data_dir, warehouse.root)
    assert to_sorted_tuples(loaded_df, "source_file", "candidate_name") == [
        ("lok sabha.csv", "René"),
        ("lok_sabha.csv", "Asha"),
    ]


def test_land_files_preserves_files_from_input_dir(spark, tmp_path, warehouse):
    input_dir = write_inputs(
        tmp_path, landed_files=[make_csv_file_row("lok_sabha_1.csv", "Votes", "1")]
    )
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "lok_sabha_2.csv").write_text("Votes\n2\n")
    jobs.land_files(spark, input_dir, warehouse.root, folder=str(tmp_path / "inbox"))
    assert to_sorted_tuples(
        jobs.ingest_election_files(spark, input_dir, warehouse.root), "file_id", "votes"
    ) == [(1, 1), (2, 2)]
    add_input(
        tmp_path,
        "landed_files",
        [make_csv_file_row("lok_sabha_3.csv", "Votes", "3", file_id=2)],
    )
    with pytest.raises(JobFailedError, match="both have a landed file 2"):
        jobs.ingest_election_files(spark, input_dir, warehouse.root)


def test_inserts_new_candidates_exactly_once(spark, tmp_path, warehouse):
    input_dir = write_inputs(
        tmp_path,
        election_results=[{"candidate_name": "Known"}] * 2,
        landed_files=[
            make_csv_file_row(
                "lok_sabha.csv", "Candidate,Votes", "Known,1", "New,2", "New,3"
            )
        ],
    )
    first_run_df = jobs.append_new_results(spark, input_dir, warehouse.root)
    assert to_sorted_tuples(first_run_df, "votes", "action") == [
        (1, "in_target"),
        (2, "inserted"),
        (3, "repeated"),
    ]
    assert (
        to_sorted_tuples(
            jobs.append_new_results(spark, input_dir, warehouse.root), "action"
        )
        == [("in_target",)] * 3
    )
    stored = to_sorted_tuples(warehouse.read(BRONZE_RESULTS), "candidate_name", "votes")
    assert stored == [("Known", None), ("Known", None), ("New", 2)]
