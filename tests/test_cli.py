"""Tests for the CLI and warehouse maintenance jobs."""

import pytest

from tallyhouse import cli
from tallyhouse.crosscheck import build_duckdb_sql
from tallyhouse.schemas import GOLD_CANDIDATES
from tallyhouse.upkeep import jobs as upkeep
from tests.support import run_duckdb, to_sorted_tuples


def test_help_lists_every_job_with_a_description(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in cli.get_all_jobs().items()
    )


def test_passes_options_to_job_and_writes_output(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "report")
    assert (
        cli.main(
            [
                "top_districts",
                "--data-dir",
                data_dir,
                "--top",
                "3",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(output_path), "rank") == [
        (1,),
        (2,),
        (3,),
    ]


def test_failed_validation_prints_report_and_sets_exit_code(spark, data_dir, capsys):
    assert (
        cli.main(["validate_election_results", "--data-dir", data_dir])
        == cli.JOB_FAILED
    )
    captured = capsys.readouterr()
    assert "unique_candidates" in captured.out and "failed validation" in captured.err


def test_invalid_option_prints_error(spark, data_dir, capsys):
    assert (
        cli.main(
            ["browse_candidates", "--data-dir", data_dir, "--brief", "--page", "0"]
        )
        == cli.BAD_REQUEST
    )
    assert "page must be 1 or more" in capsys.readouterr().err


def test_missing_data_dir_prints_error(spark, tmp_path, capsys):
    assert (
        cli.main(["state_turnout", "--data-dir", str(tmp_path / "absent")])
        == cli.BAD_REQUEST
    )
    assert "Path does not exist" in capsys.readouterr().err


def test_published_table_stats_match_reference_queries(spark, data_dir):
    reference_queries = {
        "bronze.election_results": "FROM election_results",
        "bronze.candidate_affidavits": "FROM candidate_affidavits",
        "bronze.census_demographics": "FROM census_districts",
        "silver.election_results": build_duckdb_sql("silver_election_results"),
        "silver.candidate_affidavits": build_duckdb_sql("silver_affidavits"),
        "silver.census_demographics": build_duckdb_sql("silver_census"),
        "gold.candidate_features": build_duckdb_sql("gold_candidate_features"),
        "gold.candidate_features_state": build_duckdb_sql("gold_state_features"),
    }
    tables = {
        name: run_duckdb(data_dir, sql) for name, sql in reference_queries.items()
    }
    expected = [
        (name, column, len(table), len(table) - table[column].null_count)
        for name, table in tables.items()
        for column in table.column_names
    ]
    stats_df = upkeep.publish_warehouse_tables(spark, data_dir)
    assert to_sorted_tuples(
        stats_df, "table_name", "column_name", "row_count", "filled"
    ) == sorted(expected)
    assert dict(spark.table(GOLD_CANDIDATES.name).dtypes) == GOLD_CANDIDATES.columns
