"""Reports on the silver results: fields, parties, turnout and the balance of winners and losers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.labels import won
from tallyhouse.functions.numbers import percentage
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ranking import with_rank


def count_candidates_per_year(results: DataFrame, affidavits: DataFrame) -> DataFrame:
    """The candidates and the affidavits of each year that has either."""
    sources = {"candidates": results, "affidavits": affidavits}
    years = union_all(
        rows.select("year", F.lit(1).alias(name)) for name, rows in sources.items()
    )
    return (
        years.filter(F.isnotnull("year"))
        .groupBy("year")
        .agg(*(F.count(name).alias(name) for name in sources))
    )


def rank_parties_by_candidates(
    results: DataFrame, year: int, top_overall: int = 20, top_of_year: int = 10
) -> DataFrame:
    """The parties that field most candidates overall and in one year, where the unnamed party counts too."""
    scopes = F.when(F.col("year") == year, F.lit(["all", str(year)])).otherwise(
        F.lit(["all"])
    )
    overall = F.col("scope") == "all"
    rank = F.col("rank")
    by_size = Window.partitionBy("scope").orderBy(
        F.desc("candidates"), F.asc_nulls_last("party")
    )
    return (
        results.select("party", F.explode(scopes).alias("scope"))
        .groupBy("scope", "party")
        .agg(F.count("*").alias("candidates"))
        .filter(F.isnotnull("party") | ~overall)
        .select(
            "scope", F.row_number().over(by_size).alias("rank"), "party", "candidates"
        )
        # The constant bound lets every task drop its smaller parties before the shuffle.
        .filter(rank <= max(top_overall, top_of_year))
        .filter(rank <= F.when(overall, top_overall).otherwise(top_of_year))
    )


def major_party_performance(
    results: DataFrame, top: int = 15, min_candidates: int = 50
) -> DataFrame:
    """The large parties by win rate over all elections, with their mean vote share."""
    parties = (
        results.groupBy("party")
        .agg(
            F.count_if(F.isnotnull("candidate_name")).alias("total_candidates"),
            F.count_if(F.col("position") == 1).alias("total_wins"),
            F.avg("vote_share").alias("avg_vote_share"),
        )
        .filter(F.isnotnull("party") & (F.col("total_candidates") >= min_candidates))
        .withColumn(
            "win_rate_pct", percentage(F.col("total_wins"), F.col("total_candidates"))
        )
    )
    return with_rank(parties, [F.desc("win_rate_pct"), "party"], top)


def mean_turnout(results: DataFrame) -> DataFrame:
    """Each state's turnout, averaged over candidate rows, so that a contest weighs as much as its field."""
    return (
        results.filter(all_not_null(["state_name", "turnout_percentage"]))
        .groupBy("state_name")
        .agg(
            F.avg("turnout_percentage").alias("avg_turnout"),
            F.count("*").alias("row_count"),
        )
    )


def rank_states_by_turnout(turnouts: DataFrame) -> DataFrame:
    """The mean turnouts in falling order; comparing at 6 decimals keeps summation order out of the ranks."""
    return with_rank(turnouts, [F.round("avg_turnout", 6).desc(), "state_name"])


def class_balance(results: DataFrame, features: DataFrame) -> DataFrame:
    """The numbers and shares of losers and winners, in all results and in the training table."""
    sources = {
        "results": results.withColumn("won", won(F.col("position"))),
        "gold": features,
    }
    counts = union_all(
        rows.agg(
            F.lit(source).alias("source"),
            F.count_if(F.col("won") == 0).alias("losers"),
            F.count_if(F.col("won") == 1).alias("winners"),
        )
        for source, rows in sources.items()
    )
    return counts.select(
        "*", F.posexplode(F.array("losers", "winners")).alias("won", "row_count")
    ).select(
        "source",
        "won",
        "row_count",
        percentage(F.col("row_count"), F.col("losers") + F.col("winners")).alias(
            "share_pct"
        ),
        F.expr("losers div greatest(winners, 1)").alias("imbalance_ratio"),
    )
