"""End-to-end refresh, from ingesting new deliveries to rebuilding the gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import JobFailedError
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.plans.ingestion import run_ingestion
from tallyhouse.quality.checks import validate
from tallyhouse.schemas import BRONZE, BRONZE_RESULTS, GOLD_CANDIDATES, SILVER
from tallyhouse.session import run_concurrently


def summarize_gold_by_year(features: DataFrame) -> DataFrame:
    return features.groupBy("year").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("won") == 1).alias("winners"),
        F.count("census_id").alias("with_census"),
        F.count_if(F.col("criminal_cases") > 0).alias("with_cases"),
        F.count_if("is_crorepati").alias("crorepatis"),
        F.count_distinct("constituency_name").alias("constituencies"),
    )


def refresh(lake: Lakehouse) -> DataFrame:
    """Append new deliveries to bronze, rebuild silver and gold, and summarize the persisted gold table by year.

    Validation failures are persisted and logged but are non-blocking. A failed load or an empty silver table
    aborts the refresh and leaves gold unchanged. Rerunning never appends the same delivery twice.
    """
    lake.adopt_loaded_rows(*BRONZE)
    ingestion = run_ingestion(lake)
    if ingestion.broken_loads:
        raise JobFailedError(
            f"These loads failed twice: {'; '.join(ingestion.broken_loads)}",
            ingestion.tables,
        )
    promotions, _ = run_concurrently(
        lake.spark,
        lambda: lake.promote(*SILVER),
        lambda: validate(lake.bronze(BRONZE_RESULTS)).store(lake.warehouse),
    )
    empty_tables = [
        promotion.table for promotion in promotions if not promotion.silver_rows
    ]
    if empty_tables:
        raise JobFailedError(
            f"These silver tables are empty: {', '.join(empty_tables)}"
        )
    gold = lake.warehouse.table(GOLD_CANDIDATES)
    gold.replace(lake.derive_features())
    return summarize_gold_by_year(gold.read())
