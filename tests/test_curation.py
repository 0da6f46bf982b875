"""Tests for silver, gold and data quality logic that plain SQL cannot express: missing columns, merges and reports."""

import json
import logging
import re

import pytest

from tallyhouse.crosscheck import build_duckdb_sql
from tallyhouse.curate import jobs, lineage, silver
from tallyhouse.curate.corrections import DATA_COLUMNS
from tallyhouse.curate.gold import filings
from tallyhouse.errors import JobFailedError
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.quality import checks
from tallyhouse.quality.jobs import (
    constraint_audit,
    cross_state_matches,
    quarantine_bad_results,
    reconcile_official_electors,
)
from tallyhouse.schemas import (
    BRONZE_RESULTS,
    CANDIDATE_KEY,
    GOLD,
    SILVER,
    SILVER_AFFIDAVITS,
    SILVER_RESULTS,
)
from tallyhouse.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    candidate,
    make_csv_file_row,
    make_input_df,
    read_input,
    to_records,
    run_duckdb,
    to_sorted_tuples,
    write_inputs,
)


def silver_by_key(folder: str) -> dict[tuple, dict]:
    rows = to_records(run_duckdb(folder, build_duckdb_sql("silver_election_results")))
    return {
        tuple(row[name] for name in CANDIDATE_KEY): {
            name: row[name] for name in DATA_COLUMNS
        }
        for row in rows
    }


def test_missing_bronze_column_is_treated_as_null_and_logs_warning(
    spark, empty_data_dir, warehouse, caplog
):
    bronze_df = make_input_df(
        spark, "candidate_affidavits", [candidate("a"), candidate("A")]
    ).drop("criminal_cases")
    stats = silver.promote(
        warehouse, SILVER_AFFIDAVITS, bronze_df, Inputs(spark, empty_data_dir).parties
    )
    assert (stats.bronze_rows, stats.silver_rows, stats.dropped_rows) == (2, 1, 1)
    assert to_sorted_tuples(
        warehouse.read(SILVER_AFFIDAVITS), "affidavit_id", "criminal_cases"
    ) == [(1, 0)]
    assert "lacks the columns criminal_cases" in caplog.text


def test_missing_column_fails_only_dependent_checks(spark):
    results_df = make_input_df(
        spark, "election_results", [candidate("A", vote_share=100.0, position=1)]
    )
    assert checks.validate(results_df).passed
    outcomes = checks.validate(results_df.drop("position")).outcomes
    assert [outcome.check_name for outcome in outcomes if not outcome.passed] == [
        "position_positive"
    ]


def test_vote_share_sum_check_tolerates_five_percent_of_contests_failing(spark):
    share_totals = [94.9, 95.0, 105.0, *[100.0] * 17]
    results = [
        candidate(name, f"Seat {n}", vote_share=total / 2)
        for n, total in enumerate(share_totals)
        for name in "AB"
    ]
    assert checks.validate(make_input_df(spark, "election_results", results)).passed
    assert not checks.validate(
        make_input_df(spark, "election_results", results[:-2])
    ).passed


def test_quarantine_separates_all_invalid_rows_without_data_loss(
    spark, data_dir, warehouse
):
    quarantined_df = quarantine_bad_results(spark, data_dir, warehouse.root)
    accepted_df = warehouse.read(checks.ACCEPTED_RESULTS)
    all_ids = sorted(
        (row["result_id"],) for row in read_input(data_dir, "election_results")
    )
    assert (
        sorted(
            to_sorted_tuples(quarantined_df, "result_id")
            + to_sorted_tuples(accepted_df, "result_id")
        )
        == all_ids
    )
    assert {
        outcome.check_name
        for outcome in checks.validate(accepted_df).outcomes
        if outcome.failed
    } <= {"vote_share_sum"}


def test_constraint_audit_checks_persisted_tables(spark, tmp_path, warehouse):
    input_dir = write_inputs(tmp_path, election_results=[candidate("A")])
    with pytest.raises(JobFailedError, match="lacks silver.election_results"):
        constraint_audit(spark, input_dir, warehouse.root)
    warehouse.create(*SILVER)
    warehouse.table(SILVER_RESULTS).replace(
        make_input_df(spark, "election_results", [candidate("A")] * 2)
    )
    violations_df = constraint_audit(spark, input_dir, warehouse.root).filter(
        "NOT passed AND rule <> 'not_null'"
    )
    assert to_sorted_tuples(violations_df, "rule", "violations") == [
        ("lineage", 1),
        ("unique", 2),
    ]


def test_upserts_propagate_to_both_gold_tables_with_bronze_ids(
    spark, tmp_path, warehouse
):
    csv_lines = [
        f"2019,Alpha,Seat,{name},{position}"
        for name, position in [("a", 3), ("a", 2), ("New", 1), ("Same", 4)]
    ]
    input_dir = write_inputs(
        tmp_path,
        election_results=[
            candidate("A", position=1),
            candidate("Same", position=4),
            candidate("Other", position=5),
        ],
        candidate_affidavits=[
            candidate(name) for name in ("A", "New", "Same", "Other")
        ],
        landed_files=[
            make_csv_file_row(
                "lok_sabha.csv",
                "Year,State_Name,Constituency_Name,Candidate,Position",
                *csv_lines,
            )
        ],
    )
    Lakehouse(spark, input_dir, warehouse.root).promote(*SILVER)
    gold_df = jobs.propagate_result_corrections(spark, input_dir, warehouse.root)
    assert to_sorted_tuples(
        gold_df.selectExpr("candidate_name", "least(result_id, 4)", "won", "change")
    ) == [
        ("A", 1, 0, "updated"),
        ("New", 4, 1, "inserted"),
        ("Other", 3, 0, "unchanged"),
        ("Same", 2, 0, "unchanged"),
    ]
    silver_ids = to_sorted_tuples(warehouse.read(SILVER_RESULTS), "result_id")
    assert (
        len(silver_ids)
        == len(
            set(silver_ids)
            & set(to_sorted_tuples(warehouse.read(BRONZE_RESULTS), "result_id"))
        )
        == 4
    )
    lakehouse = Lakehouse(spark, input_dir, warehouse.root)
    assert_same_rows(lakehouse.features, lakehouse.derive_features())
    assert_same_rows(lakehouse.state_features, lakehouse.derive_state_features())

    tables = [warehouse.table(spec) for spec in (BRONZE_RESULTS, SILVER_RESULTS, *GOLD)]
    files_before = [table.files() for table in tables]
    assert set(
        to_sorted_tuples(
            jobs.propagate_result_corrections(spark, input_dir, warehouse.root),
            "change",
        )
    ) == {("unchanged",)}
    assert [table.files() for table in tables] == files_before


def test_lineage_covers_every_bronze_row_and_logs_every_promotion(
    spark, tmp_path, warehouse
):
    input_dir = write_inputs(
        tmp_path,
        election_results=[
            candidate(None),
            candidate("A"),
            candidate(None),
            candidate(" a"),
        ],
        candidate_affidavits=[candidate("A Winner"), candidate("A")],
        census_districts=[
            {"total_population": population} for population in (5, 5, 0, None)
        ],
    )
    expected = [
        *[("affidavits", 1, "promoted", 1), ("affidavits", 2, "repeated", 1)],
        *[("census", n, "promoted", n) for n in (1, 2)],
        *[("census", n, "no_population", None) for n in (3, 4)],
        *[("results", n, "promoted", n) for n in (1, 2)],
        *[("results", n, "repeated", n - 2) for n in (3, 4)],
    ]
    for _ in range(2):
        lineage_df = jobs.promotion_lineage(spark, input_dir, warehouse.root)
        assert (
            to_sorted_tuples(lineage_df, "dataset", "bronze_id", "fate", "kept_id")
            == expected
        )
    timestamps = to_sorted_tuples(warehouse.read(lineage.PROMOTIONS), "promoted_at")
    assert (len(timestamps), len(set(timestamps))) == (6, 2)
    assert set(
        to_sorted_tuples(
            warehouse.read(lineage.BRONZE_LINEAGE).filter("fate = 'promoted'"),
            "promoted_at",
        )
    ) == {timestamps[-1]}


def test_reconciles_last_official_elector_count_with_first_count_in_results(
    spark, tmp_path
):
    elector_counts = [
        ("Old", "seat", 100),
        ("ALPHA", "Seat", "2e2"),
        ("Alpha", "Seat", "-"),
        ("Alpha", "No_Result", 0),
    ]
    records = [
        {"year": 2019, "state_ut": state, "pc_name": constituency, "electors": count}
        for state, constituency, count in elector_counts
    ]
    page = {
        "pull_id": 1,
        "dataset": "electors_constituency",
        "page_no": 0,
        "status": 200,
    }
    input_dir = write_inputs(
        tmp_path,
        opendata_pages=[
            {**page, "body": json.dumps({"records": [*records, {"year": 2019}]})}
        ],
        election_results=[
            candidate("A"),
            candidate("B", state="Old", electors=210),
            candidate("C", electors=999),
        ],
        state_aliases=[{"alias": "Old", "state_name": "Alpha"}],
    )
    assert to_sorted_tuples(reconcile_official_electors(spark, input_dir)) == [
        (2019, "Alpha", "No Result", 1, 0, 0, None, None),
        (2019, "Alpha", "Seat", 2, 200, 3, 210, 5.0),
    ]


def test_census_join_salts_skewed_constituencies(spark, data_dir, salted, capsys):
    features_df = Lakehouse(spark, data_dir).derive_features()
    features_df.explain()
    assert "_lane" in capsys.readouterr().out
    assert_same_rows(
        features_df, run_duckdb(data_dir, build_duckdb_sql("gold_candidate_features"))
    )


@pytest.mark.parametrize("stored", [[], [SILVER_RESULTS]], ids=["bronze", "silver"])
def test_skew_detection_does_not_evaluate_affidavit_join(
    spark, tmp_path, salted, monkeypatch, capsys, stored
):
    candidates = [
        candidate(f"C{i}", state=["Alpha", "ALPHA "][i % 2]) for i in range(12)
    ]
    lakehouse = Lakehouse(
        spark,
        write_inputs(
            tmp_path, election_results=candidates, candidate_affidavits=candidates
        ),
    )
    lakehouse.require(*stored)
    assert to_sorted_tuples(
        lakehouse.derive_features(), "affidavit_id", "result_id"
    ) == [(row_id, row_id) for row_id in range(1, 13)]
    fail_if_evaluated = (
        "assert_true(affidavit_id + result_id < 0, 'The matches were computed') IS NULL"
    )
    monkeypatch.setattr(
        "tallyhouse.curate.gold.filings",
        lambda *args, **kwargs: filings(*args, **kwargs).filter(fail_if_evaluated),
    )
    lakehouse.derive_features().explain()
    assert "_lane" in capsys.readouterr().out


def test_sort_keys_start_with_candidate_name_instead_of_low_cardinality_year(
    spark, data_dir, capsys
):
    lakehouse = Lakehouse(spark, data_dir)
    filings(
        lakehouse.results, lakehouse.affidavits.hint("merge"), how="inner"
    ).explain()
    leading_sort_keys = re.findall(r"Sort \[(\w+)", capsys.readouterr().out)
    assert set(leading_sort_keys) == {"candidate_name", "result_candidate_name"}


def test_same_state_option_joins_on_state_when_affidavit_has_one(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        election_results=[candidate("A", state="Alpha"), candidate("A", state="Beta")],
        candidate_affidavits=[
            candidate("A", state="ALPHA"),
            candidate("A", state=None),
        ],
    )
    gold_df = jobs.gold_candidate_features(spark, input_dir, same_state=True)
    assert to_sorted_tuples(gold_df, "affidavit_id", "result_id") == [
        (1, 1),
        (2, 1),
        (2, 2),
    ]
    assert to_sorted_tuples(
        cross_state_matches(spark, input_dir), "affidavit_id", "result_id"
    ) == [(1, 2)]


def test_state_features_are_empty_for_year_without_results(
    spark, tmp_path, warehouse, caplog
):
    input_dir = write_inputs(
        tmp_path,
        election_results=[candidate("A"), candidate("B")],
        candidate_affidavits=[candidate("A")],
    )
    with caplog.at_level(logging.INFO, "tallyhouse"):
        assert jobs.gold_state_features(spark, input_dir, warehouse.root).count() == 2
    assert "50.0% with an affidavit, 0.0% with census data" in caplog.text
    assert (
        jobs.gold_state_features(spark, input_dir, warehouse.root, year=1800).count()
        == 0
    )


def test_census_code_repair_logs_repaired_file_names(spark, data_dir, caplog):
    jobs.census_code_repair(spark, data_dir)
    assert "codes.csv holds state codes in place of names" in caplog.text
