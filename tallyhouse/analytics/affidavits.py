"""Reports on candidate affidavits (criminal cases, wealth, education) and how they relate to election outcomes."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, alias_columns, make_struct
from tallyhouse.functions.numbers import CRORE, correlation, percentage, rounded_ratio
from tallyhouse.operators.frames import aggregate_to_rows, unpivot_values
from tallyhouse.operators.ranking import with_rank

CORRELATION_COLUMNS = [
    "criminal_cases",
    "serious_criminal_cases",
    "total_assets",
    "total_liabilities",
    "vote_share",
    "won",
]


def compute_criminal_case_rates(outcomes: DataFrame) -> DataFrame:
    """Return one summary row for affidavits with a matched outcome, assets, criminal cases and serious cases."""
    counts = outcomes.agg(
        F.count("*").alias("total"),
        F.count("position").alias("matched"),
        F.count("total_assets").alias("with_assets"),
        F.count_if("has_criminal_case").alias("with_cases"),
        F.count_if("has_serious_case").alias("with_serious"),
    )
    numerators = {
        "matched_pct": "matched",
        "cases_pct": "with_cases",
        "serious_pct": "with_serious",
    }
    return counts.withColumns(
        {
            name: percentage(F.col(count_col), F.col("total"))
            for name, count_col in numerators.items()
        }
    )


def summarize_latest_election(affidavits: DataFrame) -> DataFrame:
    """Summarize the latest election in one row: affidavits, candidates with cases, crorepatis and mean assets."""
    count_exprs = {
        "affidavits": F.count("*"),
        "with_criminal_cases": F.count_if("has_criminal_case"),
        "crorepatis": F.count_if("is_crorepati"),
    }
    assets = F.col("total_assets").cast("decimal(20, 0)")
    avg_assets_cr = rounded_ratio(
        F.sum(assets), F.count(assets).cast("decimal(20, 0)") * CRORE, per=1
    )
    return (
        affidavits.filter(F.isnotnull("year"))
        .groupBy("year")
        .agg(*alias_columns(count_exprs), avg_assets_cr.alias("avg_assets_cr"))
        .agg(F.max_by(F.struct("*"), "year").alias("latest"))
        .select("latest.*")
        .fillna(0, list(count_exprs))
    )


def rank_parties_by_criminal_share(
    outcomes: DataFrame, top: int = 15, min_candidates: int = 30
) -> DataFrame:
    """Return the top parties by percentage of candidates with declared criminal cases."""
    party_stats = outcomes.groupBy("party").agg(
        F.count_if(F.isnotnull("candidate_name")).alias("total"),
        percentage(F.count_if("has_criminal_case"), F.count("*")).alias(
            "pct_with_cases"
        ),
    )
    eligible_parties = party_stats.filter(
        F.isnotnull("party") & (F.col("total") >= min_candidates)
    )
    return with_rank(eligible_parties, [F.desc("pct_with_cases"), "party"], top)


def aggregate_outcomes_by_attribute(outcomes: DataFrame) -> DataFrame:
    """Compute win rate and mean vote share by criminal record, wealth and education, excluding unknown outcomes."""
    labels = {
        "criminal": F.when(F.col("has_criminal_case"), "Has Cases").otherwise(
            "Clean Record"
        ),
        "wealth": F.when(F.col("is_crorepati"), "Crorepati (>₹1Cr)").otherwise(
            "Non-Crorepati"
        ),
        "education": F.col("education"),
    }
    return (
        outcomes.filter(F.isnotnull("position"))
        .select("won", "vote_share", unpivot_values(labels, "attribute", "label"))
        .groupBy("attribute", "label")
        .agg(
            F.count("*").alias("candidates"),
            percentage(F.sum("won"), F.count("*")).alias("win_rate_pct"),
            F.avg("vote_share").alias("avg_vote_share"),
        )
    )


def attribute_correlations(outcomes: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of attributes, using only complete rows."""
    corr_matrix = {
        (x, x): F.when(F.min(x) < F.max(x), 1.0) for x in CORRELATION_COLUMNS
    }
    for x, y in combinations(CORRELATION_COLUMNS, 2):
        corr_matrix[x, y] = corr_matrix[y, x] = correlation(x, y)
    sample_size = F.count("*")
    cells = [
        make_struct(column_x=x, column_y=y, n=sample_size, r=r)
        for (x, y), r in corr_matrix.items()
    ]
    return aggregate_to_rows(
        outcomes.filter(all_not_null(["position", *CORRELATION_COLUMNS])), cells
    )
