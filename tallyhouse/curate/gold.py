"""The gold layer: two feature tables, and the affidavits with their election outcomes.

Silver is deduplicated by candidate, so joins between results and affidavits have no hot keys. The census
grows with the results, so it is broadcast only when its measured size is small; otherwise, skewed
constituency or state keys are salted.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.labels import won
from tallyhouse.functions.numbers import percentage
from tallyhouse.operators.frames import collect_at_most, conform_to_schema
from tallyhouse.operators.joins import SizedFrame, join_skewed, materialize_with_size
from tallyhouse.schemas import (
    CANDIDATE_KEY,
    CENSUS_RATES,
    AFFIDAVIT_JOIN_KEY,
    GOLD_CANDIDATES,
    GOLD_STATES,
    SEAT_KEY,
    SILVER_AFFIDAVITS,
    SILVER_CENSUS,
    SILVER_RESULTS,
    omit_columns,
)

log = logging.getLogger(__name__)

MAX_YEARS = 100_000

# Default values for candidates without an affidavit.
AFFIDAVIT_DEFAULTS = {
    "criminal_cases": 0,
    "serious_criminal_cases": 0,
    "has_criminal_case": False,
    "has_serious_case": False,
    "is_crorepati": False,
}


def filter_to_affidavit_years(results: DataFrame, affidavits: DataFrame) -> DataFrame:
    """Filter results to the years that have affidavits, pruning the many earlier years at the scan."""
    years = collect_at_most(
        affidavits.select("year").distinct(), MAX_YEARS, "election years"
    )
    return results.filter(
        F.col("year").isin(sorted(year for (year,) in years if year is not None))
    )


def filings(
    results: DataFrame,
    affidavits: DataFrame,
    same_state: bool = False,
    how: str = "left",
) -> DataFrame:
    """Join affidavits to results, taking the state from the result. A left join keeps unmatched affidavits.

    The join key excludes the state, so candidates with the same name and constituency name produce a row each.
    With ``same_state``, an affidavit with a non-null state matches only results from that state.
    """
    results = filter_to_affidavit_years(results, affidavits).drop("party")
    results = results.withColumnsRenamed(
        {key: f"result_{key}" for key in AFFIDAVIT_JOIN_KEY}
    )
    # Both sides are sorted by the join keys in this order, which is fast only if the first key has high cardinality.
    conditions = [
        F.col(key) == F.col(f"result_{key}") for key in reversed(AFFIDAVIT_JOIN_KEY)
    ]
    if same_state:
        conditions.append(
            F.isnull("filed_state") | (F.col("filed_state") == F.col("state_name"))
        )
    renamed_affidavits = affidavits.withColumnRenamed("state_name", "filed_state")
    return renamed_affidavits.join(results, conditions, how).withColumn(
        "won", won(F.col("position"))
    )


def build_affidavit_outcomes(filings_df: DataFrame) -> DataFrame:
    """Select each affidavit's fields along with the candidate's position, votes and vote share."""
    affidavit_cols = omit_columns(SILVER_AFFIDAVITS.columns, "affidavit_id")
    return filings_df.selectExpr(
        "affidavit_id",
        "result_id",
        *affidavit_cols,
        "position",
        "votes",
        "vote_share",
        "won",
    )


def key_districts_by_constituency(census: DataFrame) -> SizedFrame:
    """Key census districts by ``SEAT_KEY``, using the district name as the constituency name."""
    districts = census.withColumnRenamed("district_name", "constituency_name").dropna(
        subset=SEAT_KEY
    )
    return materialize_with_size(
        districts.select(
            *(name for name in districts.columns if name in GOLD_CANDIDATES.columns)
        )
    )


def candidate_features(
    matches: DataFrame,
    districts: SizedFrame,
    seat_sizes: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Left-join the inner-joined ``filings`` to every census district with the same name as the constituency.

    With a large census, ``seat_sizes`` avoids recomputing the matches to detect skewed constituency keys.
    """
    id_columns = ["affidavit_id", "result_id"]
    enriched = join_skewed(
        matches, districts, SEAT_KEY, spread_by=id_columns, estimate_sizes=seat_sizes
    )
    return enriched.withColumnRenamed("n_cand", "total_candidates").selectExpr(
        *GOLD_CANDIDATES.columns
    )


def candidacies(
    results: DataFrame, affidavits: DataFrame, year: int | None = None
) -> DataFrame:
    """Left-join results to affidavits on the candidate key, including state, optionally filtering to one year."""
    results = conform_to_schema(
        results, SILVER_RESULTS.columns, warn_as=SILVER_RESULTS.name
    )
    affidavits = conform_to_schema(
        affidavits, SILVER_AFFIDAVITS.columns, warn_as=SILVER_AFFIDAVITS.name
    )
    if year is not None:
        results, affidavits = (
            df.filter(F.col("year") == year) for df in (results, affidavits)
        )
    return results.join(affidavits.drop("party"), CANDIDATE_KEY, "left")


def _log_transform(column: str) -> Column:
    return F.round(F.log1p(F.greatest(column, F.lit(0))), 4)


def state_features(candidacies_df: DataFrame, census: DataFrame) -> DataFrame:
    """Enrich each candidacy with state-level census means and log-transformed assets and population."""
    means = {f"district_{rate}": F.avg(rate) for rate in CENSUS_RATES}
    state_stats = (
        conform_to_schema(census, SILVER_CENSUS.columns, warn_as=SILVER_CENSUS.name)
        .filter(F.isnotnull("state_name"))
        .groupBy("state_name")
        .agg(
            F.sum(F.col("total_population").cast("double")).alias("population"),
            *alias_columns(means),
        )
    )
    features = {
        "won": won(F.col("position")),
        "log_total_assets": _log_transform("total_assets"),
        "log_district_population": _log_transform("population"),
    }
    enriched = join_skewed(
        candidacies_df, state_stats, ["state_name"], spread_by=["result_id"]
    )
    return (
        enriched.fillna(AFFIDAVIT_DEFAULTS)
        .withColumns(features)
        .selectExpr(*GOLD_STATES.columns)
    )


def log_match_rates(state_features_df: DataFrame) -> None:
    """Log the percentages of state-level feature rows matched to an affidavit and to census data."""
    rates = state_features_df.agg(
        percentage(F.count("education"), F.count("*")),
        percentage(F.count_if(F.col("log_district_population") > 0), F.count("*")),
    )
    affidavit_rate, census_rate = (rate or 0 for rate in rates.first())
    log.info(
        "%s: %.1f%% with an affidavit, %.1f%% with census data",
        GOLD_STATES.name,
        affidavit_rate,
        census_rate,
    )
