"""Dashboard metrics computed from the gold candidate features.

Each gold row counts as one candidate. Ties are broken by name so that rankings are deterministic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_ratio, sum_or_zero
from tallyhouse.operators.frames import unpivot_values
from tallyhouse.operators.ranking import with_rank


def _count_candidates_and_wins(features: DataFrame, *keys: str) -> DataFrame:
    return features.groupBy(*keys).agg(
        F.count("*").alias("candidates"), F.count_if(F.col("won") == 1).alias("wins")
    )


def _count_by_column_value(features: DataFrame, **dimensions: str) -> DataFrame:
    """Return (list_name, value, candidates, wins) for each distinct value of the given columns in a single pass."""
    return _count_candidates_and_wins(
        features.select("won", unpivot_values(dimensions, "list_name", "value")),
        "list_name",
        "value",
    )


def compute_win_rates(features: DataFrame, *keys: str) -> DataFrame:
    """Compute the candidate count, win count and win percentage for each group."""
    return _count_candidates_and_wins(features, *keys).withColumn(
        "win_rate", rounded_ratio(F.col("wins"), F.col("candidates"))
    )


def compute_summary_metrics(features: DataFrame) -> DataFrame:
    """Return one row with candidate, constituency and state counts and the party with the most wins."""
    dimensions = {
        "seats": "constituency_name",
        "states": "state_name",
        "parties": "party",
    }
    is_constituency, is_state, is_party = (
        F.col("list_name") == name for name in dimensions
    )
    has_name = F.isnotnull("value")
    wins = F.col("wins")
    party_wins = F.when(is_party & has_name & (wins > 0), wins)
    top_party = F.min_by(
        "value", F.when(party_wins.isNotNull(), F.struct(-wins, "value"))
    )
    return _count_by_column_value(features, **dimensions).agg(
        sum_or_zero(F.when(is_state, F.col("candidates"))).alias("total_candidates"),
        F.count_if(is_constituency & has_name).alias("total_constituencies"),
        F.count_if(is_state & has_name).alias("total_states"),
        F.coalesce(top_party, F.lit("N/A")).alias("top_party"),
        F.coalesce(F.max(party_wins), F.lit(0)).alias("top_party_wins"),
    )


def get_top_parties(
    features: DataFrame, metric: str, top: int, min_candidates: int
) -> DataFrame:
    """Return the top non-null parties with at least ``min_candidates`` candidates, by ``wins`` or ``win_rate``."""
    eligible_parties = compute_win_rates(features, "party").filter(
        F.isnotnull("party") & (F.col("candidates") >= min_candidates)
    )
    return with_rank(eligible_parties, [F.desc(metric), "party"], top)


def build_filter_options(features: DataFrame, min_candidates: int = 5) -> DataFrame:
    """Build the explorer's filter options: all states by name, and parties meeting ``min_candidates`` by size."""
    is_party = F.col("list_name") == "parties"
    candidates = F.col("candidates")
    rank_window = Window.partitionBy("list_name").orderBy(
        F.when(is_party, candidates).desc(), F.asc_nulls_last("value")
    )
    return (
        _count_by_column_value(features, states="state_name", parties="party")
        .filter(~is_party | (candidates >= min_candidates))
        .select(
            "list_name",
            F.row_number().over(rank_window).alias("rank"),
            "value",
            "candidates",
        )
    )


def compute_win_rates_by_criminal_record(features: DataFrame) -> DataFrame:
    label = F.when(F.col("criminal_cases") > 0, "Has Criminal Cases").otherwise(
        "Clean Record"
    )
    return compute_win_rates(features.withColumn("label", label), "label")


def compute_win_rates_by_education(features: DataFrame) -> DataFrame:
    return with_rank(
        compute_win_rates(features, "education"), [F.desc("win_rate"), "education"]
    )
