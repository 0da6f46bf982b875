"""Fuzzy name matching of seats to districts, affidavits to results, and candidates across elections.

Each job first deduplicates its rows by spelling, so a repeated name is compared only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.curate.gold import filter_to_affidavit_years
from tallyhouse.functions.columns import all_not_null
from tallyhouse.functions.labels import won
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import keep_first, with_group_totals
from tallyhouse.operators.similarity import join_similar_names
from tallyhouse.schemas import CANDIDATE_KEY, AFFIDAVIT_JOIN_KEY, SEAT_KEY
from tallyhouse.session import materialize, materialize_all

# Party value of the "None of the Above" ballot option, which is not a real candidate.
NOTA_NAME = "NOTA"


def _best_match_agg(tiebreaker: str, *extra_cols: str) -> Column:
    """Aggregate fuzzy matches into a ``best`` struct, choosing the lowest distance, then the lowest ``tiebreaker``."""
    return F.min(
        F.struct(
            "distance",
            *(f"similar.{field}" for field in (tiebreaker, "name", *extra_cols)),
        )
    ).alias("best")


def named_seats(results: DataFrame) -> DataFrame:
    return results.filter(all_not_null(SEAT_KEY)).select(*SEAT_KEY).distinct()


def match_closest_districts(
    seats: DataFrame, census: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each seat to the district in its state with the closest name; ties go to the district loaded first."""
    key = ["state_name", "name"]
    districts = census.select(
        "state_name", F.col("district_name").alias("name"), "census_id", "literacy_rate"
    )
    districts = keep_first(districts.filter(all_not_null(key)), key, "census_id")
    seats, districts = materialize_all(
        seats.withColumnRenamed("constituency_name", "name"), districts
    )
    # An exact match is always the closest, so only seats without one need the fuzzy join.
    exact = districts.select(
        *key, F.struct("name", "census_id", "literacy_rate").alias("similar")
    )
    fuzzy = join_similar_names(
        materialize(seats.join(districts, key, "left_anti")),
        districts,
        ["state_name"],
        max_edits,
    )
    candidates = fuzzy.unionByName(exact.withColumn("distance", F.lit(0)))
    matches = candidates.groupBy(*key).agg(
        _best_match_agg("census_id", "literacy_rate")
    )
    return seats.join(matches, key, "left").selectExpr(
        "state_name",
        "name AS constituency_name",
        "best.census_id",
        "best.name AS district_name",
        "best.distance",
        "best.literacy_rate",
    )


def recover_affidavits(
    results: DataFrame, affidavits: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each affidavit with no exact match in the results, find the closest name in its contest within ``max_edits``.

    The state must also match if the affidavit has one. Ties go to the result loaded first.
    """
    contest_key = ["year", "constituency_name"]

    def select_names(df: DataFrame, id_column: str) -> DataFrame:
        valid_df = df.filter(all_not_null(AFFIDAVIT_JOIN_KEY)).withColumnRenamed(
            "candidate_name", "name"
        )
        return valid_df.select(id_column, *contest_key, "state_name", "name")

    candidates = materialize(
        select_names(filter_to_affidavit_years(results, affidavits), "result_id")
    )
    unmatched = materialize(
        select_names(affidavits, "affidavit_id").join(
            candidates, [*contest_key, "name"], "left_anti"
        )
    )
    matches = (
        join_similar_names(unmatched, candidates, contest_key, max_edits)
        .filter("state_name IS NULL OR state_name = similar.state_name")
        .groupBy("affidavit_id")
        .agg(_best_match_agg("result_id"))
    )
    return unmatched.join(matches, "affidavit_id", "left").selectExpr(
        "affidavit_id",
        *contest_key,
        "name AS candidate_name",
        "best.result_id",
        "best.name AS matched_name",
        "best.distance",
    )


def _with_spelling_stats(results: DataFrame) -> DataFrame:
    """Return each candidacy with statistics for its (seat, spelling) group; ``node`` is the group's lowest result id."""
    # Silver has one row per spelling, seat and year, so window partitions are bounded by the number of years.
    spelling_window = Window.partitionBy("name", *SEAT_KEY)
    contest_count = F.count("*").over(spelling_window)
    candidates = results.filter(
        all_not_null(CANDIDATE_KEY) & ~F.col("party").eqNullSafe(NOTA_NAME)
    )
    return candidates.withColumnRenamed("candidate_name", "name").select(
        "result_id",
        "year",
        *SEAT_KEY,
        "name",
        F.min("result_id").over(spelling_window).alias("node"),
        F.when(contest_count == 1, F.col("year")).alias("only_year"),
        contest_count.alias("own_contests"),
        F.sum(won(F.col("position"))).over(spelling_window).alias("own_wins"),
        F.lit(1).cast("bigint").alias("own_spellings"),
    )


def _build_spelling_edges(spellings: DataFrame) -> DataFrame:
    """Return pairs of spellings in a seat that are one edit apart, unless both occur only in the same single year."""
    pairs = join_similar_names(
        spellings.select(*SEAT_KEY, "name", "node", "only_year"),
        None,
        SEAT_KEY,
        max_edits=1,
    )
    return pairs.filter("coalesce(only_year <> similar.only_year, true)").select(
        "node", "similar.node"
    )


def cluster_candidate_careers(results: DataFrame) -> DataFrame:
    """Cluster each seat's candidacies by person, and add that person's contest, win and spelling counts to each row.

    Rows from different years are the same person if their names are at most one edit apart, and matches are
    transitive. The person id is the lowest result id in the cluster.
    """
    candidacies = materialize(_with_spelling_stats(results))
    spellings = candidacies.filter("result_id = node")
    components = connected_components(_build_spelling_edges(spellings))
    members = components.unionByName(
        components.select("root", F.col("root").alias("node")).distinct()
    )

    # Most spellings are singleton clusters, so only the linked ones need to be aggregated.
    totals = {name: F.sum(f"own_{name}") for name in ("contests", "wins", "spellings")}
    linked = materialize(
        spellings.select("node", *(f"own_{name}" for name in totals)).join(
            members, "node"
        )
    )
    person_totals = with_group_totals(
        linked, ["root"], totals, spread_by=["node"]
    ).select("node", "root", *totals)
    return candidacies.join(person_totals, "node", "left").select(
        "result_id",
        "year",
        F.col("name").alias("candidate_name"),
        F.coalesce("root", "node").alias("person_id"),
        *(F.coalesce(name, f"own_{name}").alias(name) for name in totals),
    )
