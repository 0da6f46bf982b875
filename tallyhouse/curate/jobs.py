"""Entry points that build the silver and gold tables and audit the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.curate import corrections, gold, lineage, spellings
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.schemas import (
    BRONZE_AFFIDAVITS,
    BRONZE_CENSUS,
    BRONZE_RESULTS,
    GOLD_CANDIDATES,
    GOLD_STATES,
    SILVER,
    SILVER_AFFIDAVITS,
    SILVER_CENSUS,
    SILVER_RESULTS,
)


def silver_election_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Promote results to silver: clean names, standardize parties, and deduplicate by candidate and contest."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    lake.promote(SILVER_RESULTS)
    return lake.results


def silver_census(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Promote populated census districts to silver, with standardized names and five demographic rates."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    lake.promote(SILVER_CENSUS)
    return lake.census


def silver_affidavits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Promote affidavits to silver: clean names, add education levels and case and wealth flags, and deduplicate."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    lake.promote(SILVER_AFFIDAVITS)
    return lake.affidavits


def upsert_result_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    file_name: str | None = None
) -> DataFrame:
    """Load landed results into bronze, upsert them into silver, and return the table with each row's action."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    incoming = corrections.ingest_corrections(lake, file_name, SILVER_RESULTS)
    return corrections.merge_corrections(lake.warehouse, incoming)


def propagate_result_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    file_name: str | None = None
) -> DataFrame:
    """Propagate landed results through bronze and silver to gold, and return each gold row with its change type."""
    return corrections.propagate_corrections(
        Lakehouse(spark, data_dir, warehouse_dir), file_name
    )


def promotion_lineage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Promote all three datasets, log the timestamp, and return each bronze row's silver id or drop reason."""
    return lineage.promote_with_lineage(Lakehouse(spark, data_dir, warehouse_dir)).drop(
        "promoted_at"
    )


def gold_candidate_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    same_state: bool = False
) -> DataFrame:
    """Rebuild the feature table for training and dashboards, partitioned by year and sorted by state."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    lake.warehouse.table(GOLD_CANDIDATES).replace(lake.derive_features(same_state))
    return lake.features


def gold_state_features(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    year: int | None = None
) -> DataFrame:
    """Rebuild the feature table of all candidates with state-level census means, optionally for one year."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    lake.warehouse.table(GOLD_STATES).replace(lake.derive_state_features(year))
    gold.log_match_rates(lake.state_features)
    return lake.state_features


def gold_state_features_one_year(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    year: int = 2019
) -> DataFrame:
    """Rebuild the state-level features, reading only one year's partitions of the persisted silver tables."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    lake.require(*SILVER)
    return gold_state_features(spark, data_dir, lake.warehouse.root, year=year)


def affidavit_outcomes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return every affidavit with its matching election outcome, if any."""
    return Lakehouse(spark, data_dir, warehouse_dir).outcomes


def census_code_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return census names and codes, moving codes found in the name columns to the code columns."""
    return corrections.repair_census_codes(
        Lakehouse(spark, data_dir, warehouse_dir).bronze(BRONZE_CENSUS)
    )


def clean_name_spellings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every raw variant of a place or candidate name with its cleaned form."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    specs = {
        "results": BRONZE_RESULTS,
        "affidavits": BRONZE_AFFIDAVITS,
        "census": BRONZE_CENSUS,
    }
    return spellings.count_name_variants(
        {source: lake.bronze(spec) for source, spec in specs.items()}
    )


def education_buckets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map each raw education value to one of eight levels."""
    return spellings.map_education_variants(
        Lakehouse(spark, data_dir, warehouse_dir).bronze(BRONZE_AFFIDAVITS)
    )


def party_spellings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List every party name variant with its canonical name and row counts, to find gaps in the alias table."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return spellings.audit_party_variants(
        lake.bronze(BRONZE_RESULTS), lake.bronze(BRONZE_AFFIDAVITS), lake.inputs.parties
    )


def state_name_alignment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count rows per canonical state name in all three sources, and flag states without census data."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    counts = [
        lake.over_silver(spellings.rows_per_state, spec)
        for spec in (SILVER_RESULTS, SILVER_AFFIDAVITS)
    ]
    return spellings.audit_state_alignment(
        *counts, spellings.rows_per_state(lake.census), lake.inputs.states
    )
