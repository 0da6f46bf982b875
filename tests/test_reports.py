"""Tests for report pagination, search, export, approximate aggregates and query plans."""

import json
import re
from collections import defaultdict

import pytest

from tallyhouse.analytics import explorer, jobs
from tallyhouse.cli import get_all_jobs
from tallyhouse.crosscheck import build_duckdb_sql
from tallyhouse.curate.jobs import gold_candidate_features
from tallyhouse.schemas import GOLD_IDS
from tests.support import (
    candidate,
    to_records,
    run_duckdb,
    to_sorted_tuples,
    write_inputs,
)


def run_reference_query(data_dir: str, query_name: str) -> list[dict]:
    return to_records(run_duckdb(data_dir, build_duckdb_sql(query_name)))


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def gold_dir(spark, data_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("gold"))
    gold_candidate_features(spark, data_dir, warehouse_dir)
    return warehouse_dir


@pytest.fixture(scope="module")
def listing(data_dir) -> list[dict]:
    order_by = (
        f"year DESC, state_name NULLS LAST, constituency_name, {', '.join(GOLD_IDS)}"
    )
    return to_records(
        run_duckdb(
            data_dir,
            f"{build_duckdb_sql('gold_candidate_features')} ORDER BY {order_by}",
        )
    )


@pytest.mark.parametrize("shallow_rows", [0, explorer.SHALLOW_ROWS])
def test_pagination_returns_each_row_exactly_once(
    spark, data_dir, gold_dir, listing, monkeypatch, shallow_rows
):
    monkeypatch.setattr(explorer, "SHALLOW_ROWS", shallow_rows)
    num_pages = -(-len(listing) // 200)
    actual = []
    for page in range(1, num_pages + 2):
        page_df = jobs.browse_candidates(
            spark, data_dir, gold_dir, page=page, per_page=200
        )
        actual += sorted(to_records(page_df), key=lambda row: row["row_no"])
    totals = {"total": len(listing), "total_pages": num_pages}
    assert actual == [
        {"row_no": n + 1, "page": n // 200 + 1, **totals, **row}
        for n, row in enumerate(listing)
    ]
    out_of_range_df = jobs.count_candidates(
        spark, data_dir, gold_dir, page=num_pages + 1, per_page=200
    )
    assert to_records(out_of_range_df) == [
        {"page": num_pages + 1, "per_page": 200, **totals, "page_rows": 0}
    ]


@pytest.mark.parametrize(
    ("name", "least", "top"),
    [
        ("dashboard_party_stats", 5, 10),
        ("party_win_rates", 10, 15),
        ("party_criminal_share", 30, 15),
        ("major_party_performance", 50, 15),
    ],
)
def test_party_ranking_applies_inclusive_minimum_and_breaks_ties_by_name(
    spark, tmp_path, name, least, top
):
    # Candidates who win and declare a criminal case: all in the smallest party, two in "Z" and one in each other party.
    party_counts = {"A small": (least - 1, least - 1), "Z": (least, 2)} | {
        f"P{n:02d}": (least, 1) for n in range(20)
    }
    rows = [
        candidate(
            f"{party} {n}",
            party=party,
            position=1 if n < num_winners else 2,
            criminal_cases=int(n < num_winners),
        )
        for party, (num_candidates, num_winners) in party_counts.items()
        for n in range(num_candidates)
    ]
    report_df = getattr(jobs, name)(
        spark, write_inputs(tmp_path, election_results=rows, candidate_affidavits=rows)
    )
    assert to_sorted_tuples(report_df, "rank", "party") == list(
        enumerate(["Z", *(f"P{n:02d}" for n in range(top - 1))], start=1)
    )


def test_affidavit_year_filter_is_pushed_down_to_scan(spark, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path,
        candidate_affidavits=[candidate("A", year=year) for year in (2019, None, 2014)],
    )
    assert re.search(
        r"PushedFilters: .*In\(year, \[2014,2019\]\)",
        get_explain_output(jobs.party_win_rates(spark, input_dir), capsys),
    )


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"page": 0}, "page must be 1 or more"),
        ({"per_page": 9}, "from 10 to 200"),
        ({"per_page": 201}, "from 10 to 200"),
        ({"search": "(unclosed"}, "not a valid regular expression"),
    ],
)
def test_browse_candidates_rejects_invalid_options(
    spark, data_dir, gold_dir, options, message
):
    with pytest.raises(ValueError, match=message):
        jobs.browse_candidates(spark, data_dir, gold_dir, **options)


def test_literal_search_treats_regex_metacharacters_as_text(spark, data_dir, gold_dir):
    matches_df = jobs.browse_candidates(
        spark, data_dir, gold_dir, search=".k. o'", literal=True
    )
    assert set(to_sorted_tuples(matches_df, "candidate_name")) == {("R.K. O'Dev",)}


def test_export_contains_all_rows_in_page_order(
    spark, data_dir, gold_dir, listing, tmp_path, uncoalesced
):
    export_dir = tmp_path / "export"
    returned = to_records(
        jobs.explorer_export(spark, data_dir, gold_dir, folder=str(export_dir)).orderBy(
            "row_no"
        )
    )
    written = [
        json.loads(line)
        for file in sorted(export_dir.glob("part-*"))
        for line in file.read_bytes().splitlines()
    ]
    expected = [
        {
            "row_no": index + 1,
            "page_no": index // 50 + 1,
            **{name: row[name] for name in GOLD_IDS},
            "record": {
                name: "" if value is None else value
                for name, value in row.items()
                if name not in GOLD_IDS
            },
        }
        for index, row in enumerate(listing)
    ]
    assert [
        {**row, "record": json.loads(row["record"])} for row in returned
    ] == expected
    assert written == expected


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, empty_data_dir):
    rows_by_period = defaultdict(list)
    for row in run_reference_query(data_dir, "silver_election_results"):
        for period in {"all", str(row["year"] or "all")}:
            rows_by_period[period].append(row)
    estimates = {
        period: counts
        for period, *counts in to_sorted_tuples(
            jobs.approx_distinct_counts(spark, data_dir)
        )
    }
    assert estimates.keys() == rows_by_period.keys()
    for period, rows in rows_by_period.items():
        exact_counts = [
            len({row[name] for row in rows} - {None})
            for name in ("constituency_name", "candidate_name", "party")
        ]
        assert estimates[period] == [
            len(rows),
            *(pytest.approx(count, rel=0.02) for count in exact_counts),
        ]
    assert to_sorted_tuples(jobs.approx_distinct_counts(spark, empty_data_dir)) == [
        ("all", 0, 0, 0, 0)
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    assets_by_group = defaultdict(list)
    for row in run_reference_query(data_dir, "silver_affidavits"):
        if None not in (row["year"], row["party"], row["total_assets"]):
            assets_by_group[row["year"], row["party"]].append(row["total_assets"])
    estimates = to_sorted_tuples(jobs.approx_asset_quantiles(spark, data_dir))
    assert len(estimates) == len(assets_by_group)
    for year, party, n, min_assets, *quantiles, max_assets in estimates:
        amounts = sorted(assets_by_group[year, party])
        assert (n, min_assets, max_assets) == (len(amounts), amounts[0], amounts[-1])
        for level, estimate in zip(
            (0.25, 0.5, 0.75, 0.9, 0.99), quantiles, strict=True
        ):
            assert estimate in [
                a
                for rank, a in enumerate(amounts, 1)
                if abs(rank - level * n) <= 0.005 * n + 1
            ]


def test_report_prunes_columns_and_avoids_python_udfs(spark, data_dir, capsys):
    plan = get_explain_output(jobs.top_parties_by_candidates(spark, data_dir), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        re.findall(r"(\w+):", read_schema)
        == "result_id year state_name constituency_name candidate_name party".split()
    )
    assert "partial_min_by" in plan and "Python" not in plan


def test_explorer_uses_partition_pruning_and_predicate_pushdown(
    spark, data_dir, gold_dir, capsys
):
    plan = get_explain_output(
        jobs.browse_candidates(spark, data_dir, gold_dir, state="Varundesh", year=2019),
        capsys,
    )
    assert re.search(r"PartitionFilters: .*= 2019", plan)
    assert "EqualTo(state_name,Varundesh)" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "name", ["class_balance", "attribute_correlations", "layer_reconciliation"]
)
def test_reports_use_no_cross_join(spark, data_dir, capsys, name):
    assert not re.search(
        "Cartesian|NestedLoop",
        get_explain_output(get_all_jobs()[name](spark, data_dir), capsys),
    )
