"""Tests for multi-step jobs: validation gates, retries and restarts."""

import pytest

from tallyhouse.crosscheck import build_duckdb_sql
from tallyhouse.curate import silver
from tallyhouse.errors import JobFailedError
from tallyhouse.plans import curation, ingestion, jobs
from tallyhouse.schemas import GOLD_CANDIDATES, SILVER_CENSUS, SILVER_RESULTS
from tests.support import candidate, to_records, to_sorted_tuples, write_inputs

VALID_RESULTS = [
    candidate("A", vote_share=60.0, position=1),
    candidate("B", vote_share=40.0, position=2),
]
GOLD_BY_YEAR_SQL = f"""
    SELECT year, count(*) AS row_count, count(*) FILTER (won = 1) AS winners, count(census_id) AS with_census,
        count(*) FILTER (criminal_cases > 0) AS with_cases, count(*) FILTER (is_crorepati) AS crorepatis,
        count(DISTINCT constituency_name) AS constituencies
    FROM ({build_duckdb_sql("gold_candidate_features")}) GROUP BY year"""


def write_minimal_inputs(input_dir, results: list[dict]) -> str:
    districts = [
        {"state_name": "Alpha", "district_name": "Seat", "total_population": 10}
    ]
    return write_inputs(
        input_dir,
        election_results=results,
        candidate_affidavits=[candidate("A")],
        census_districts=districts,
    )


def outcomes(tasks_df, attempt: int = 1) -> dict[str, tuple]:
    rows = [row for row in to_records(tasks_df) if row.get("attempt", 1) == attempt]
    return {row["task"]: (row["status"], row["row_count"]) for row in rows}


def break_down(*_):
    raise OSError("made-up failure")


def test_valid_results_pass_validation_and_restart_is_noop(spark, tmp_path, warehouse):
    input_dir = write_minimal_inputs(tmp_path, VALID_RESULTS)
    tasks = outcomes(jobs.curation_run(spark, input_dir, warehouse.root, strict=True))
    assert tasks["transform_election_results"] == ("success", 2)
    assert tasks["verify_silver_counts"] == ("success", 4)
    assert (
        outcomes(
            jobs.curation_restart(spark, input_dir, warehouse.root, strict=True),
            attempt=2,
        )
        == {}
    )


def test_restart_quarantines_invalid_rows_and_preserves_completed_tables(
    spark, tmp_path, warehouse
):
    input_dir = write_minimal_inputs(
        tmp_path, [candidate("a", position=0), *VALID_RESULTS]
    )
    with pytest.raises(JobFailedError) as exc_info:
        jobs.curation_run(spark, input_dir, warehouse.root, strict=True)
    assert outcomes(exc_info.value.report)["transform_election_results"] == (
        "skipped",
        None,
    )
    assert warehouse.table(SILVER_RESULTS).is_blank()
    census_files = warehouse.read(SILVER_CENSUS).inputFiles()

    assert outcomes(
        jobs.curation_restart(spark, input_dir, warehouse.root, strict=True), attempt=2
    ) == {
        "validate_election_results": ("success", 2),
        "transform_election_results": ("success", 2),
        "transform_census": ("kept", 1),
        "transform_affidavits": ("kept", 1),
        "verify_silver_counts": ("success", 4),
    }
    assert to_sorted_tuples(warehouse.read(SILVER_RESULTS), "result_id") == [(2,), (3,)]
    assert warehouse.read(SILVER_CENSUS).inputFiles() == census_files


def test_restart_can_fail_validation_again(spark, tmp_path):
    tasks = outcomes(
        jobs.curation_restart(spark, write_minimal_inputs(tmp_path, VALID_RESULTS[:1])),
        attempt=2,
    )
    assert tasks["validate_election_results"] == ("failed", 1)
    assert (
        tasks["transform_election_results"]
        == tasks["verify_silver_counts"]
        == ("skipped", None)
    )


def test_interrupted_restart_resumes_without_third_attempt(
    spark, tmp_path, warehouse, monkeypatch
):
    input_dir = write_minimal_inputs(tmp_path, VALID_RESULTS[:1])
    original_step = curation._Attempt._step

    def fail_before_verification(attempt, task_name, *args, **kwargs):
        if (attempt.number, task_name) == (2, curation.VERIFY_TASK):
            break_down()
        return original_step(attempt, task_name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(curation._Attempt, "_step", fail_before_verification)
        jobs.curation_restart(spark, input_dir, warehouse.root)
    for _ in range(2):
        assert (
            to_sorted_tuples(
                jobs.curation_restart(spark, input_dir, warehouse.root), "attempt"
            )
            == [(1,)] * 5 + [(2,)] * 5
        )


def test_restart_reruns_failed_task(spark, tmp_path, warehouse, monkeypatch):
    input_dir = write_minimal_inputs(tmp_path, VALID_RESULTS)
    with monkeypatch.context() as patch:
        patch.setitem(silver.TRANSFORMS, SILVER_CENSUS.name, break_down)
        assert outcomes(jobs.curation_run(spark, input_dir, warehouse.root))[
            "transform_census"
        ] == ("failed", None)
    tasks = outcomes(
        jobs.curation_restart(spark, input_dir, warehouse.root, strict=True), attempt=2
    )
    assert (tasks["transform_census"], tasks["transform_election_results"]) == (
        ("success", 1),
        ("kept", 2),
    )


def test_failed_load_retries_idempotently_without_blocking_other_loads(
    spark, tmp_path, monkeypatch
):
    load_results = ingestion.LOADS["results"]["landed_files"]
    load_reports = []

    def fail_after_first_write(*args):
        load_reports.append(load_results(*args))
        return load_reports[1] if len(load_reports) > 1 else break_down()

    loads = {
        "results": {"landed_files": fail_after_first_write},
        "census": {"census_sheets": break_down},
    }
    monkeypatch.setattr(ingestion, "LOADS", loads)
    input_dir = write_inputs(
        tmp_path,
        landed_files=[{"file_name": "lok_sabha.csv", "content": b"Votes\n1\n1\n"}],
    )
    with pytest.raises(JobFailedError, match="census_sheets") as exc_info:
        jobs.ingestion_run(spark, input_dir, strict=True)
    assert [report.loaded for report in load_reports] == [2, 0]
    assert to_sorted_tuples(exc_info.value.report) == [
        ("bronze.candidate_affidavits", 0, 0, "EMPTY"),
        ("bronze.census_demographics", 0, 0, "EMPTY"),
        ("bronze.election_results", 2, 1, "OK"),
    ]


def test_refresh_fails_before_gold_when_silver_table_is_empty(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(ingestion, "LOADS", {})
    with pytest.raises(JobFailedError, match=SILVER_CENSUS.name):
        jobs.warehouse_refresh(
            spark,
            write_inputs(tmp_path, election_results=VALID_RESULTS),
            warehouse.root,
        )
    assert not warehouse.table(GOLD_CANDIDATES).exists()
