"""Entry points for the data quality checks and audits."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import JobFailedError
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.quality import audits, checks, electors
from tallyhouse.schemas import (
    BRONZE_AFFIDAVITS,
    BRONZE_CENSUS,
    BRONZE_RESULTS,
    CANDIDATE_KEY,
    SILVER,
    SILVER_AFFIDAVITS,
    SILVER_RESULTS,
)


def _load_bronze_and_silver(lake: Lakehouse) -> audits.BronzeAndSilver:
    return {
        "results": (lake.bronze(BRONZE_RESULTS), lake.results),
        "affidavits": (lake.bronze(BRONZE_AFFIDAVITS), lake.affidavits),
        "census": (lake.bronze(BRONZE_CENSUS), lake.census),
    }


def validate_election_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Run the six checks that bronze results must pass before promotion."""
    validation = checks.validate(
        Lakehouse(spark, data_dir, warehouse_dir).bronze(BRONZE_RESULTS, as_stored=True)
    )
    if strict and not validation.passed:
        raise JobFailedError(
            "The bronze results failed validation", validation.report(spark)
        )
    return validation.report(spark)


def quarantine_bad_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write invalid and valid results to separate tables and return the invalid rows with their failure reasons."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    checks.quarantine(lake.warehouse, lake.bronze(BRONZE_RESULTS))
    return lake.warehouse.read(checks.QUARANTINED_RESULTS).select(
        "result_id", *CANDIDATE_KEY, "source_file", "reasons"
    )


def duplicate_candidate_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find bronze results with a duplicate natural key and flag conflicting values."""
    return checks.find_duplicate_rows(
        Lakehouse(spark, data_dir, warehouse_dir).bronze(BRONZE_RESULTS)
    )


def contest_share_sums(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum the vote shares for each bronze contest."""
    return checks.contest_share_sums(
        Lakehouse(spark, data_dir, warehouse_dir).bronze(BRONZE_RESULTS)
    )


def constraint_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count not-null, uniqueness and lineage violations in bronze and the stored silver tables."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    lake.require(*SILVER)
    return audits.constraint_violations(_load_bronze_and_silver(lake))


def layer_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the bronze and silver row counts of each dataset."""
    return audits.layer_counts(
        _load_bronze_and_silver(Lakehouse(spark, data_dir, warehouse_dir))
    )


def join_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the match rate and fan-out of each feature join."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    affidavit_coverage = lake.over_silver(
        audits.affidavit_coverage, SILVER_RESULTS, SILVER_AFFIDAVITS
    )
    census_coverage = audits.census_coverage(
        lake.over_silver(audits.seat_sizes, SILVER_RESULTS), lake.census
    )
    return affidavit_coverage.unionByName(census_coverage)


def cross_state_matches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find gold join matches that link an affidavit to a same-named candidate's result in another state."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return audits.cross_state_matches(lake.results, lake.affidavits, lake.inputs.states)


def incomplete_contests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find silver contests with missing or extra candidates, or without exactly one winner."""
    return Lakehouse(spark, data_dir, warehouse_dir).over_silver(
        audits.incomplete_contests, SILVER_RESULTS
    )


def feature_table_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a one-row summary of the state-level feature table."""
    return audits.feature_summary(
        Lakehouse(spark, data_dir, warehouse_dir).state_features
    )


def bronze_load_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: int = audits.FIRST_RECENT_YEAR
) -> DataFrame:
    """Summarize the years and states in the bronze results, with candidate counts for recent elections."""
    return audits.load_summary(
        Lakehouse(spark, data_dir, warehouse_dir).bronze(BRONZE_RESULTS), since
    )


def reconcile_official_electors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each contest's official elector count with the count reported in the results."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    states = lake.inputs.states
    official = electors.official_electors(lake.inputs.read("opendata_pages"), states)
    return electors.reconcile(
        official, lake.over_silver(electors.reported_electors, SILVER_RESULTS), states
    )
