"""Entry points for the multi-step pipelines."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import JobFailedError
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.plans.curation import Curation, resume_curation, run_curation
from tallyhouse.plans.ingestion import run_ingestion
from tallyhouse.plans.refresh import refresh


def ingestion_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load all new results, census tables and affidavits into bronze and return per-table counts."""
    ingestion = run_ingestion(Lakehouse(spark, data_dir, warehouse_dir))
    if strict and ingestion.broken_loads:
        raise JobFailedError(
            f"These loads failed twice: {'; '.join(ingestion.broken_loads)}",
            ingestion.tables,
        )
    return ingestion.tables


def _get_curation_tasks(curation: Curation, strict: bool) -> DataFrame:
    if strict and not curation.passed:
        raise JobFailedError("The curation didn't complete", curation.tasks)
    return curation.tasks


def curation_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate, rebuild the silver tables not blocked by validation, and return each task's status and row count."""
    return _get_curation_tasks(
        run_curation(Lakehouse(spark, data_dir, warehouse_dir)), strict
    ).drop("attempt")


def curation_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Resume a curation run, quarantining invalid rows if validation failed, and return its full task log."""
    return _get_curation_tasks(
        resume_curation(Lakehouse(spark, data_dir, warehouse_dir)), strict
    )


def warehouse_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process all new deliveries through bronze, silver and gold and return the gold counts per year."""
    return refresh(Lakehouse(spark, data_dir, warehouse_dir))
