"""Entry points for the streaming jobs.

Each job processes data added to the data folder or warehouse since its last run, then stops and returns its output
table, so jobs can be chained. Set ``every`` to a trigger interval, such as "1 minute", to keep a job running instead.
Progress is checkpointed after each micro-batch, which reads up to ``files_per_batch`` Parquet files per source.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lakehouse import Lakehouse
from tallyhouse.model.store import load_model
from tallyhouse.model.trials import warehouse_with_model
from tallyhouse.schemas import (
    BRONZE_AFFIDAVITS,
    BRONZE_RESULTS,
    CANDIDATE_KEY,
    FILE_POSITION_FIELDS,
    LANDED_FILES,
    SILVER_RESULTS,
)
from tallyhouse.streaming import streams

FILES_PER_BATCH = 1_000


def stream_ingest_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream landed results exports into bronze and return that table's main columns."""
    lake = Lakehouse(spark, data_dir, warehouse_dir).ready_to_load(BRONZE_RESULTS)
    files = lake.stream(LANDED_FILES, files_per_batch)
    streams.ingest_results(
        lake.warehouse, files, lake.inputs.headers["results"], every
    ).awaitTermination()
    output_columns = [
        *FILE_POSITION_FIELDS,
        *CANDIDATE_KEY,
        "party",
        "votes",
        "vote_share",
        "position",
        "source_file",
    ]
    return lake.warehouse.read(BRONZE_RESULTS).select(*output_columns)


def stream_silver_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream bronze results into silver, handling late and duplicate rows."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    results = lake.stream(BRONZE_RESULTS, files_per_batch)
    streams.maintain_silver_results(
        lake.warehouse, results, lake.inputs.parties, every
    ).awaitTermination()
    return lake.warehouse.read(SILVER_RESULTS)


def stream_quality_by_file(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track row-level data quality violations per source file in the results stream."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    streams.track_quality(
        lake.warehouse, lake.stream(BRONZE_RESULTS, files_per_batch), every
    ).awaitTermination()
    return lake.warehouse.read(streams.FILE_QUALITY)


def stream_party_standings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream results and affidavits through silver into gold and return win rates per year and party."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    bronze_streams = lake.stream(BRONZE_RESULTS, files_per_batch), lake.stream(
        BRONZE_AFFIDAVITS, files_per_batch
    )
    query = streams.maintain_party_standings(
        lake.warehouse, *bronze_streams, lake.census, lake.inputs.parties, every
    )
    query.awaitTermination()
    return lake.warehouse.read(streams.PARTY_STANDINGS)


def stream_deliveries_to_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream landed results and affidavits through bronze, silver and gold, and return the party standings."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    streams.stream_files_to_gold(
        lake, lake.stream(LANDED_FILES, files_per_batch), every
    ).awaitTermination()
    return lake.warehouse.read(streams.PARTY_STANDINGS)


def stream_score_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score streaming prediction requests with the saved model, writing one response per request."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    model = load_model(warehouse_with_model(spark, data_dir, warehouse_dir))
    profiles = lake.inputs.stream("candidate_profiles", files_per_batch)
    streams.serve_predictions(lake.warehouse, profiles, model, every).awaitTermination()
    return lake.warehouse.read(streams.PREDICTION_RESPONSES)
