"""Audit log and row-level lineage for bronze-to-silver promotions."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import with_name_keys
from tallyhouse.lakehouse import BRONZE_BY_SILVER_TABLE, Lakehouse
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.operators.groups import with_group_totals
from tallyhouse.schemas import (
    CANDIDATE_KEY,
    LOAD_METADATA_FIELDS,
    SILVER_AFFIDAVITS,
    SILVER_CENSUS,
    SILVER_RESULTS,
    TableSpec,
)
from tallyhouse.session import run_concurrently

DATASETS = {
    "results": SILVER_RESULTS,
    "affidavits": SILVER_AFFIDAVITS,
    "census": SILVER_CENSUS,
}
PROMOTIONS = TableSpec(
    "ops.promotions",
    {
        "table_name": "string",
        "promoted_at": "timestamp",
        "bronze_rows": "bigint",
        "silver_rows": "bigint",
    },
)
BRONZE_LINEAGE = TableSpec(
    "ops.bronze_fates",
    {
        "dataset": "string",
        "bronze_id": "bigint",
        **LOAD_METADATA_FIELDS,
        "fate": "string",
        "kept_id": "bigint",
        "promoted_at": "timestamp",
    },
)


def _build_row_lineage(lake: Lakehouse, dataset: str) -> DataFrame:
    """Return each bronze row's promotion status (``fate``) and the id of its corresponding silver row."""
    spec = DATASETS[dataset]
    id_column = next(iter(spec.columns))
    bronze = lake.bronze(BRONZE_BY_SILVER_TABLE[spec.name])
    if spec is SILVER_CENSUS:
        promoted = lake.warehouse.read(spec).select(
            id_column, F.col(id_column).alias("kept_id")
        )
        lineage = bronze.join(promoted, id_column, "left")
    else:
        aggs = {"kept_id": F.min(id_column)}
        has_duplicates = F.col("group_size") > 1
        lineage = with_group_totals(
            with_name_keys(bronze, dataset),
            CANDIDATE_KEY,
            aggs,
            [id_column],
            having=has_duplicates,
        )
        lineage = lineage.withColumn("kept_id", F.coalesce("kept_id", id_column))
    kept_id = F.col("kept_id")
    status = (
        F.when(kept_id.isNull(), "no_population")
        .when(kept_id == F.col(id_column), "promoted")
        .otherwise("repeated")
    )
    source_columns = [
        F.lit(dataset).alias("dataset"),
        F.col(id_column).alias("bronze_id"),
        *LOAD_METADATA_FIELDS,
    ]
    return lineage.select(*source_columns, status.alias("fate"), kept_id)


def promote_with_lineage(lake: Lakehouse) -> DataFrame:
    """Rebuild the silver tables without the validation gate, log the run, and persist and return the row lineage."""
    reports = lake.promote(*DATASETS.values())
    now = datetime.now(UTC)
    log_entries = [
        (report.table, now, report.bronze_rows, report.silver_rows)
        for report in reports
    ]
    lake.warehouse.table(PROMOTIONS).append(
        create_local_df(lake.spark, log_entries, PROMOTIONS.columns)
    )
    lineage = union_all(
        run_concurrently(
            lake.spark,
            *(partial(_build_row_lineage, lake, dataset) for dataset in DATASETS)
        )
    )
    table = lake.warehouse.table(BRONZE_LINEAGE)
    table.replace(
        lineage.withColumn(
            "promoted_at", F.when(F.col("fate") == "promoted", F.lit(now))
        )
    )
    return table.read()
