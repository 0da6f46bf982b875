"""Report entry points. Jobs read persisted silver and gold tables if available, or derive them from bronze."""

import logging
import math
import re
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    affidavits,
    census,
    dashboard,
    elections,
    estimates,
    explorer,
    profiling,
    swings,
)
from tallyhouse.curate import gold
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.schemas import GOLD_CANDIDATES, SILVER_RESULTS
from tallyhouse.session import materialize

log = logging.getLogger(__name__)


def dashboard_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return candidate, constituency and state counts and the party with the most wins."""
    return dashboard.compute_summary_metrics(
        Lakehouse(spark, data_dir, warehouse_dir).features
    )


def dashboard_party_stats(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    top: int = 10,
    min_candidates: int = 5,
) -> DataFrame:
    """Return the top parties by wins, with their candidate counts and win rates."""
    return dashboard.get_top_parties(
        Lakehouse(spark, data_dir, warehouse_dir).features, "wins", top, min_candidates
    )


def dashboard_filter_lists(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the explorer's state and party filter options."""
    return dashboard.build_filter_options(
        Lakehouse(spark, data_dir, warehouse_dir).features
    )


def party_win_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    top: int = 15,
    min_candidates: int = 10,
) -> DataFrame:
    """Return the top parties by win rate."""
    return dashboard.get_top_parties(
        Lakehouse(spark, data_dir, warehouse_dir).features,
        "win_rate",
        top,
        min_candidates,
    )


def criminal_record_win_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute win rates for candidates with and without declared criminal cases."""
    return dashboard.compute_win_rates_by_criminal_record(
        Lakehouse(spark, data_dir, warehouse_dir).features
    )


def education_win_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank education levels by candidate win rate."""
    return dashboard.compute_win_rates_by_education(
        Lakehouse(spark, data_dir, warehouse_dir).features
    )


def browse_candidates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    state: str | None = None,
    party: str | None = None,
    year: int | None = None,
    search: str | None = None,
    literal: bool = False,
    page: int = 1,
    per_page: int = explorer.USUAL_PER_PAGE,
    brief: bool = False,
) -> DataFrame:
    """Return one page of filtered candidates, with regex or literal search on candidate or constituency name."""
    requested_page = explorer.Page(page, per_page)
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    candidates = (
        lake.features.select(*explorer.SUMMARY_COLUMNS) if brief else lake.features
    )
    condition = explorer.matching(
        spark, state, party, year, re.escape(search) if search and literal else search
    )
    return explorer.paginate(
        lake.for_reuse(GOLD_CANDIDATES, candidates.filter(condition)), requested_page
    )


def middle_page(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    per_page: int = explorer.USUAL_PER_PAGE,
) -> DataFrame:
    """Return the middle page of the unfiltered browse_candidates listing."""
    first_page = explorer.Page(size=per_page)
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    candidates = lake.for_reuse(GOLD_CANDIDATES, lake.features)
    return explorer.paginate(
        candidates,
        explorer.Page(
            max(math.ceil(candidates.count() / per_page / 2), first_page.number),
            per_page,
        ),
    )


def count_candidates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    state: str | None = None,
    party: str | None = None,
    year: int | None = None,
    search: str | None = None,
    page: int = 1,
    per_page: int = explorer.USUAL_PER_PAGE,
) -> DataFrame:
    """Return pagination totals for a browse_candidates request, even if no rows match or the page is out of range."""
    request = explorer.matching(spark, state, party, year, search), explorer.Page(
        page, per_page
    )
    return explorer.compute_pagination_totals(
        Lakehouse(spark, data_dir, warehouse_dir).features, {"": request}
    ).drop("request")


def explorer_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return count_candidates totals for six predefined requests, ranging from unfiltered to no matches."""
    build_filter = partial(explorer.matching, spark)
    make_page = explorer.Page
    requests = {
        "all": (build_filter(), make_page()),
        "blank": (build_filter(state="", party="", year=0, search=""), make_page()),
        "filtered": (build_filter(party="IND", year=2019), make_page(2, 25)),
        "searched": (
            build_filter(state="Varundesh", search="pur|van"),
            make_page(size=200),
        ),
        "no_match": (build_filter(party="IND", year=1900), make_page()),
        "past_end": (build_filter(party="IND"), make_page(1_000_000_000, 200)),
    }
    return explorer.compute_pagination_totals(
        Lakehouse(spark, data_dir, warehouse_dir).features, requests
    )


def explorer_page(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a predefined browse_candidates query: page 2 of the 2019 independents, at 25 rows per page."""
    return browse_candidates(
        spark, data_dir, warehouse_dir, party="IND", year=2019, page=2, per_page=25
    ).drop("page")


def explorer_search(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a predefined browse_candidates search: the first 200 regex matches in one state, summary columns only."""
    return browse_candidates(
        spark,
        data_dir,
        warehouse_dir,
        state="Varundesh",
        search=r"^dr\.|pur|van",
        per_page=200,
        brief=True,
    ).drop("page")


def explorer_export(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Export all candidates as paginated JSON records to a new directory, under the warehouse by default."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    folder = folder or lake.warehouse.folder(
        "exports", f"candidates-{uuid.uuid4().hex}"
    )
    log.info("Exporting the candidates to %s", folder)
    return explorer.export_pages(lake.features, folder)


def explorer_display_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the initials, party class and labels that the explorer displays for each candidate."""
    return explorer.build_display_rows(
        Lakehouse(spark, data_dir, warehouse_dir).features
    )


def candidates_per_year(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count candidates and affidavits per election year."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return elections.count_candidates_per_year(lake.results, lake.affidavits)


def top_parties_by_candidates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    year: int = 2019,
) -> DataFrame:
    """Rank parties by candidate count: the top 20 across all years and the top 10 for the given year."""
    return elections.rank_parties_by_candidates(
        Lakehouse(spark, data_dir, warehouse_dir).results, year
    )


def major_party_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank major parties by win rate across all elections and include their mean vote share."""
    return elections.major_party_performance(
        Lakehouse(spark, data_dir, warehouse_dir).results
    )


def state_turnout(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank states by mean voter turnout."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return elections.rank_states_by_turnout(
        lake.over_silver(elections.mean_turnout, SILVER_RESULTS)
    )


def party_vote_swing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each party's vote swing and seat change per state between consecutive general elections."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return swings.compute_vote_swings(
        lake.over_silver(swings.party_totals, SILVER_RESULTS), lake.inputs.states
    )


def class_balance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the class balance of winners and losers in the full results and in the training table."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return elections.class_balance(lake.results, lake.features)


def affidavit_case_rates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the percentages of affidavits with a matched outcome, criminal cases and serious cases."""
    return affidavits.compute_criminal_case_rates(
        Lakehouse(spark, data_dir, warehouse_dir).outcomes
    )


def latest_affidavit_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize criminal cases and wealth for candidates in the latest election."""
    return affidavits.summarize_latest_election(
        Lakehouse(spark, data_dir, warehouse_dir).affidavits
    )


def party_criminal_share(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 15 parties by percentage of candidates with declared criminal cases."""
    return affidavits.rank_parties_by_criminal_share(
        Lakehouse(spark, data_dir, warehouse_dir).outcomes
    )


def outcomes_by_attribute(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute win rate and mean vote share by criminal record, wealth and education."""
    return affidavits.aggregate_outcomes_by_attribute(
        Lakehouse(spark, data_dir, warehouse_dir).outcomes
    )


def attribute_correlations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the correlation matrix of criminal cases, assets, liabilities, vote share and outcome."""
    return affidavits.attribute_correlations(
        Lakehouse(spark, data_dir, warehouse_dir).outcomes
    )


def top_districts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    top: int = 10,
) -> DataFrame:
    """Return the most populous districts with their literacy rate and sex ratio."""
    return census.rank_districts_by_population(
        Lakehouse(spark, data_dir, warehouse_dir).census, top
    )


def state_literacy_ranking(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank states by mean district literacy and flag the top and bottom five."""
    return census.rank_states_by_literacy(
        Lakehouse(spark, data_dir, warehouse_dir).census
    )


def state_demographics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the census by state, with unweighted and population-weighted rates."""
    return census.aggregate_state_demographics(
        Lakehouse(spark, data_dir, warehouse_dir).census
    )


def literacy_turnout_fit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return literacy and voter turnout per state, with their correlation and least-squares fit."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return census.fit_literacy_turnout_regression(
        lake.census, lake.over_silver(elections.mean_turnout, SILVER_RESULTS)
    )


def column_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile column types and null counts for the three analysis tables and log a preview of each."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    results = lake.for_reuse(SILVER_RESULTS, lake.results)
    tables = {
        "silver_election_results": results,
        "silver_census": lake.census,
        "affidavit_outcomes": materialize(
            gold.build_affidavit_outcomes(gold.filings(results, lake.affidavits))
        ),
    }
    for name, table in tables.items():
        profiling.log_preview(name, table)
    return profiling.profile_columns(tables)


def descriptive_statistics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute count, mean, dispersion and exact quartiles for result and census measures and declared assets."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return profiling.descriptive_statistics(lake.results, lake.census, lake.outcomes)


def vote_share_histogram(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    bins: int = 40,
) -> DataFrame:
    """Compute vote share histograms for winners and non-winners using shared bins."""
    return profiling.compute_vote_share_histogram(
        Lakehouse(spark, data_dir, warehouse_dir).results, bins
    )


def log_asset_histogram(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    bins: int = 40,
) -> DataFrame:
    """Compute a histogram of declared assets on a log10 scale."""
    return profiling.log_asset_histogram(
        Lakehouse(spark, data_dir, warehouse_dir).outcomes, bins
    )


def literacy_histogram(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    bins: int = 30,
) -> DataFrame:
    """Compute a histogram of district literacy rates."""
    return profiling.compute_literacy_histogram(
        Lakehouse(spark, data_dir, warehouse_dir).census, bins
    )


def density_curves(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute kernel density estimates for vote share, declared assets and literacy, at 200 points each."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return profiling.compute_density_curves(lake.results, lake.census, lake.outcomes)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of constituencies, candidate names and parties, per year and overall."""
    return Lakehouse(spark, data_dir, warehouse_dir).over_silver(
        estimates.distinct_counts, SILVER_RESULTS
    )


def approx_asset_quantiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate quartiles and upper percentiles of declared assets by election year and party."""
    return estimates.estimate_asset_quantiles(
        Lakehouse(spark, data_dir, warehouse_dir).affidavits
    )
