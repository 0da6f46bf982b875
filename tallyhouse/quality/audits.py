"""Data quality audits: constraints that Parquet doesn't enforce, row count reconciliation, and join coverage."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.curate.gold import filings
from tallyhouse.functions.columns import (
    all_not_null,
    any_of,
    alias_columns,
    true_condition_names,
    make_struct,
)
from tallyhouse.functions.numbers import percentage, sum_or_zero
from tallyhouse.operators.frames import aggregate_to_rows, union_all
from tallyhouse.operators.joins import AliasLookup
from tallyhouse.schemas import CANDIDATE_KEY, CONTEST_KEY, AFFIDAVIT_JOIN_KEY, SEAT_KEY

FIRST_RECENT_YEAR = 2009


class Constraints(NamedTuple):
    """A table's declared constraints: its natural key and non-nullable columns."""

    table_name: str
    key: Sequence[str]
    required: Sequence[str] = ()


_DISTRICT_KEY = ["state_name", "district_name"]
# Dataset name -> (bronze constraints, silver constraints).
CONSTRAINTS = {
    "results": (
        Constraints("election_results", CANDIDATE_KEY),
        Constraints(
            "silver_election_results",
            CANDIDATE_KEY,
            [*CANDIDATE_KEY, "party", "votes", "position"],
        ),
    ),
    "affidavits": (
        Constraints("candidate_affidavits", CANDIDATE_KEY),
        Constraints("silver_affidavits", CANDIDATE_KEY, CANDIDATE_KEY),
    ),
    "census": (
        Constraints("census_districts", ["state_code", "district_code"]),
        Constraints(
            "silver_census", _DISTRICT_KEY, [*_DISTRICT_KEY, "total_population"]
        ),
    ),
}

# Dataset name -> (bronze DataFrame, silver DataFrame).
BronzeAndSilver = Mapping[str, tuple[DataFrame, DataFrame]]


def _key_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count uniqueness and not-null violations with a single group-by on the natural key."""
    null_counts = {
        f"null_{column}": F.count_if(F.isnull(column))
        for column in constraints.required
    }
    key_counts = df.groupBy(*constraints.key).agg(
        F.count("*").alias("copies"), *alias_columns(null_counts)
    )
    duplicates = F.when(
        (F.col("copies") > 1) & all_not_null(constraints.key), F.col("copies")
    )
    rules = [
        ("unique", "natural_key", duplicates),
        *(("not_null", name, f"null_{name}") for name in constraints.required),
    ]
    metrics = [
        make_struct(
            table_name=constraints.table_name,
            rule=rule,
            subject=subject,
            violations=sum_or_zero(violations),
        )
        for rule, subject, violations in rules
    ]
    return aggregate_to_rows(key_counts, metrics)


def _lineage_violations(
    bronze: DataFrame, silver: DataFrame, table_name: str
) -> DataFrame:
    """Count silver rows whose ID (the first column) is missing from bronze."""
    orphans = silver.join(bronze, silver.columns[0], "left_anti")
    metric = make_struct(
        table_name=table_name,
        rule="lineage",
        subject="bronze_id",
        violations=F.count("*"),
    )
    return aggregate_to_rows(orphans, [metric])


def constraint_violations(datasets: BronzeAndSilver) -> DataFrame:
    """Return the number of violating rows per table, rule and subject."""
    reports = []
    for dataset, (bronze, silver) in datasets.items():
        bronze_constraints, silver_constraints = CONSTRAINTS[dataset]
        reports.append(_key_violations(bronze, bronze_constraints))
        reports.append(_key_violations(silver, silver_constraints))
        reports.append(
            _lineage_violations(bronze, silver, silver_constraints.table_name)
        )
    return union_all(reports).withColumn("passed", F.col("violations") == 0)


def layer_counts(datasets: BronzeAndSilver) -> DataFrame:
    """Return each dataset's bronze and silver row counts and the number of rows dropped between the layers."""
    count_columns = ("bronze_rows", "silver_rows")
    counts = union_all(
        df.agg(F.lit(dataset).alias("dataset"), F.count("*").alias(count_column))
        for dataset, tables in datasets.items()
        for count_column, df in zip(count_columns, tables, strict=True)
    )
    bronze_rows, silver_rows = map(F.col, count_columns)
    metrics = {
        "dropped_rows": bronze_rows - silver_rows,
        "dropped_pct": percentage(bronze_rows - silver_rows, bronze_rows),
        "status": F.when(silver_rows > 0, "OK").otherwise("EMPTY"),
    }
    return (
        counts.groupBy("dataset")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumns(metrics)
    )


def join_coverage(
    name: str,
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    copies: Column | int = 1,
) -> DataFrame:
    """Compute an equi-join's match rate and fan-out from per-key counts, without running the join.

    Each left row is weighted by ``copies``.
    """
    left_count = F.col("held")
    right_count = F.col("partners")
    sides = [left.select(*keys, F.lit(copies).alias("held")), right.select(*keys)]
    rates = {
        "match_pct": percentage(F.col("matched_rows"), F.col("left_rows")),
        "fan_out": F.try_divide("pairs", "matched_rows"),
    }
    return (
        union_all(sides)
        .groupBy(*keys)
        .agg(
            F.sum(left_count).alias("held"),
            F.count_if(left_count.isNull() & all_not_null(keys)).alias("partners"),
        )
        .agg(
            F.lit(name).alias("join_name"),
            sum_or_zero(left_count).alias("left_rows"),
            sum_or_zero(F.when(right_count > 0, left_count)).alias("matched_rows"),
            sum_or_zero(left_count * right_count).alias("pairs"),
        )
        .withColumns(rates)
    )


def affidavit_coverage(results: DataFrame, affidavits: DataFrame) -> DataFrame:
    """Compute coverage for the joins between results and affidavits used by the two feature tables."""
    to_results = join_coverage(
        "affidavits_to_results", affidavits, results, AFFIDAVIT_JOIN_KEY
    )
    return to_results.unionByName(
        join_coverage("results_to_affidavits", results, affidavits, CANDIDATE_KEY)
    )


def seat_sizes(results: DataFrame) -> DataFrame:
    return results.groupBy(*SEAT_KEY).count()


def census_coverage(seat_counts: DataFrame, census: DataFrame) -> DataFrame:
    """Compute coverage for the joins from results to census districts and to census states."""
    districts = census.withColumnRenamed("district_name", "constituency_name")
    states = census.select("state_name").distinct()
    row_count = F.col("count")
    to_district = join_coverage(
        "results_to_district", seat_counts, districts, SEAT_KEY, copies=row_count
    )
    return to_district.unionByName(
        join_coverage(
            "results_to_state", seat_counts, states, ["state_name"], copies=row_count
        )
    )


def cross_state_matches(
    results: DataFrame, affidavits: DataFrame, states: AliasLookup
) -> DataFrame:
    """Return gold join matches whose affidavit and result states differ after standardizing former state names.

    These are false matches on candidate and constituency name, linking one person's affidavit to another's outcome.
    """
    matches = filings(results, affidavits).withColumnRenamed(
        "state_name", "result_state"
    )
    mismatch = F.col("filed_state") != F.col("result_state")
    standardized = states.standardize(
        states.standardize(matches.filter(mismatch), "filed_state"), "result_state"
    )
    return standardized.filter(mismatch).select(
        "affidavit_id",
        "result_id",
        *AFFIDAVIT_JOIN_KEY,
        "filed_state",
        "result_state",
        "won",
    )


def incomplete_contests(results: DataFrame) -> DataFrame:
    """Return contests without the declared candidate count or exactly one winner, ignoring null keys."""
    actual_count = F.col("candidates")
    declared_count = F.col("declared_candidates")
    winner_count = F.col("winners")
    problems = {
        "missing_candidates": actual_count < declared_count,
        "surplus_candidates": actual_count > declared_count,
        "no_winner": winner_count == 0,
        "several_winners": winner_count > 1,
    }
    return (
        results.filter(all_not_null(CONTEST_KEY))
        .groupBy(*CONTEST_KEY)
        .agg(
            F.count("*").alias("candidates"),
            F.max("n_cand").alias("declared_candidates"),
            F.count_if(F.col("position") == 1).alias("winners"),
        )
        .filter(any_of(problems.values()))
        .withColumn("problems", true_condition_names(problems))
    )


def feature_summary(state_features: DataFrame) -> DataFrame:
    """Summarize the state-level features in one row: size, years, winners, census coverage, cases and wealth."""
    return state_features.agg(
        F.count("*").alias("row_count"),
        F.sort_array(F.collect_set("year")).alias("years"),
        F.count_if(F.col("won") == 1).alias("winners"),
        F.count("district_literacy_rate").alias("with_census"),
        percentage(F.count_if("has_criminal_case"), F.count("*")).alias("criminal_pct"),
        percentage(F.count_if("is_crorepati"), F.count("*")).alias("crorepati_pct"),
    )


def load_summary(results: DataFrame, since: int = FIRST_RECENT_YEAR) -> DataFrame:
    """Return the candidate count per election from ``since`` onward, with statistics for the whole bronze table."""
    per_year_or_state = results.groupingSets(
        [["year"], ["state_name"]], "year", "state_name"
    ).agg(F.when(F.grouping("year") == 0, F.count("*")).alias("candidates"))
    recent = F.collect_list(
        F.when(F.col("year") >= since, F.struct("year", "candidates"))
    )
    stats = {
        "total_rows": F.sum("candidates"),
        "first_year": F.min("year"),
        "last_year": F.max("year"),
        "elections": F.count("year"),
        "states": F.count("state_name"),
    }
    return per_year_or_state.agg(
        F.sort_array(recent).alias("recent"), *alias_columns(stats)
    ).select(F.inline("recent"), *stats)
