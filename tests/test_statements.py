"""Verify that each job with a reference SQL statement returns the same rows as that statement."""

import pytest

from tallyhouse.cli import get_all_jobs
from tallyhouse.crosscheck import build_duckdb_sql, list_statement_names
from tests.support import assert_same_rows, run_duckdb

# These statements either return rows for empty input or must detect that the input is empty.
STATEMENTS_WITH_EMPTY_TABLE_HANDLING = [
    "affidavit_case_rates",
    "attribute_correlations",
    "class_balance",
    "constraint_audit",
    "dashboard_summary",
    "descriptive_statistics",
    "feature_table_summary",
    "join_coverage",
    "latest_affidavit_snapshot",
    "layer_reconciliation",
    "log_asset_histogram",
    "validate_election_results",
]


@pytest.mark.parametrize("name", list_statement_names())
def test_matches_duckdb_on_sample_and_edge_case_rows(job_rows, data_dir, name):
    assert_same_rows(job_rows(data_dir), run_duckdb(data_dir, build_duckdb_sql(name)))


@pytest.mark.parametrize("name", STATEMENTS_WITH_EMPTY_TABLE_HANDLING)
def test_matches_duckdb_on_empty_tables(job_rows, empty_data_dir, name):
    assert_same_rows(
        job_rows(empty_data_dir), run_duckdb(empty_data_dir, build_duckdb_sql(name))
    )
