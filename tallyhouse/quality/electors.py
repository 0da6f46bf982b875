"""Reconciliation of elector counts in the results against official figures from the open-data service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import with_clean_names
from tallyhouse.functions.numbers import percentage, to_integer
from tallyhouse.operators.joins import AliasLookup
from tallyhouse.schemas import CONTEST_KEY
from tallyhouse.sources.json_pages import accepted_records

DATASET = "electors_constituency"


def _get_field(name: str) -> Column:
    return F.try_element_at("fields", F.lit(name))


def official_electors(responses: DataFrame, states: AliasLookup) -> DataFrame:
    """Return the number of complete API ``records`` per contest and the elector count from the latest one."""
    accepted = accepted_records(responses).filter(F.col("dataset") == DATASET)
    # Pass each record through a generator so it isn't reparsed for every filter on one of its fields.
    records = accepted.select(
        F.struct("pull_id", "record_no").alias("place"),
        F.inline(F.array(F.struct("fields"))),
    )
    typed = records.select(
        "place",
        to_integer(_get_field("year"), "int").alias("year"),
        to_integer(_get_field("electors")).alias("electors"),
        _get_field("state_ut").alias("state_name"),
        _get_field("pc_name").alias("constituency_name"),
        F.lit("").alias("candidate_name"),
    )
    by_contest = states.standardize(
        with_clean_names(typed.dropna(), "results"), "state_name"
    ).groupBy(*CONTEST_KEY)
    return by_contest.agg(
        F.count("*").alias("records"),
        F.max_by("electors", "place").alias("official_electors"),
    )


def reported_electors(results: DataFrame) -> DataFrame:
    """Return each contest's row count, and the ID and electors of its ``first`` row with a non-null elector count."""
    non_null_electors = F.when(
        F.isnotnull("electors"), F.struct("result_id", "electors")
    )
    return results.groupBy(*CONTEST_KEY).agg(
        F.count("*").alias("result_rows"), F.min(non_null_electors).alias("first")
    )


def reconcile(
    official: DataFrame, reported: DataFrame, states: AliasLookup
) -> DataFrame:
    """Left join official elector counts to the reported counts and compute the percentage difference."""
    by_contest = states.standardize(reported, "state_name").groupBy(*CONTEST_KEY)
    reported_counts = by_contest.agg(
        F.sum("result_rows").alias("result_rows"),
        F.min("first")["electors"].alias("result_electors"),
    )
    difference = (
        F.col("result_electors").cast("decimal(20, 0)") - F.col("official_electors")
    ).cast("double")
    joined = official.join(reported_counts, CONTEST_KEY, "left").fillna(
        0, ["result_rows"]
    )
    return joined.withColumn(
        "difference_pct", percentage(difference, F.col("official_electors"))
    )
