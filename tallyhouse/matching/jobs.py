"""Entry points for the name matching jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lakehouse import Lakehouse
from tallyhouse.matching import names
from tallyhouse.schemas import SILVER_RESULTS


def closest_district_match(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_edits: int = 2
) -> DataFrame:
    """Match each constituency to the census district in its state with the closest name, within one or two edits."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return names.match_closest_districts(
        lake.over_silver(names.named_seats, SILVER_RESULTS), lake.census, max_edits
    )


def recover_unmatched_affidavits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_edits: int = 2
) -> DataFrame:
    """Find the most likely result for each affidavit that the exact join misses because of a spelling difference."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return names.recover_affidavits(lake.results, lake.affidavits, max_edits)


def candidate_career_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Identify returning candidates in each constituency, allowing for spelling variations between elections."""
    return names.cluster_candidate_careers(
        Lakehouse(spark, data_dir, warehouse_dir).results
    )
