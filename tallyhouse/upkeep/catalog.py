"""Discover warehouse tables and register them in the Spark catalog."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.curate.lineage import BRONZE_LINEAGE, PROMOTIONS
from tallyhouse.files import glob_paths, escape_glob
from tallyhouse.functions.columns import make_struct
from tallyhouse.ingest.affidavits import DEAD_LINKS
from tallyhouse.ingest.bronze import OVERLONG_RECORDS
from tallyhouse.ingest.opendata import opendata_table
from tallyhouse.ingest.results import UNLISTED_COLUMNS
from tallyhouse.lakehouse import INPUT_BY_BRONZE_TABLE, Lakehouse
from tallyhouse.model.requests import PROFILE_SCORES, REJECTED_REQUESTS, VALID_REQUESTS
from tallyhouse.model.store import CURRENT_MODEL
from tallyhouse.model.training import HOLDOUT_SCORES
from tallyhouse.naming import release_table_name, quote_sql_string
from tallyhouse.operators.frames import aggregate_to_rows, union_all
from tallyhouse.plans.curation import TASK_LOG
from tallyhouse.quality.checks import (
    ACCEPTED_RESULTS,
    QUARANTINED_RESULTS,
    VALIDATION_REPORT,
)
from tallyhouse.schemas import BRONZE, GOLD, INPUTS, LANDED_FILES, SILVER, TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.streaming.streams import (
    PREDICTION_RESPONSES,
    FILE_QUALITY,
    FILE_STANDINGS,
    PARTY_STANDINGS,
)
from tallyhouse.warehouse import Table, Warehouse

DECLARED_TABLES = (
    LANDED_FILES,
    *BRONZE,
    ACCEPTED_RESULTS,
    *SILVER,
    *GOLD,
    HOLDOUT_SCORES,
    PARTY_STANDINGS,
    OVERLONG_RECORDS,
    QUARANTINED_RESULTS,
    VALID_REQUESTS,
    REJECTED_REQUESTS,
    PROFILE_SCORES,
    PREDICTION_RESPONSES,
    VALIDATION_REPORT,
    FILE_QUALITY,
    FILE_STANDINGS,
    UNLISTED_COLUMNS,
    DEAD_LINKS,
    PROMOTIONS,
    BRONZE_LINEAGE,
    TASK_LOG,
    CURRENT_MODEL,
)


def get_stored_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return existing warehouse tables by name. Undeclared bronze tables are treated as open-data tables."""
    bronze_specs = [
        opendata_table(path.name)
        for path in glob_paths(warehouse.spark, warehouse.root, "bronze/[A-Za-z]*")
    ]
    tables = {
        spec.name: warehouse.table(spec) for spec in (*bronze_specs, *DECLARED_TABLES)
    }
    return {name: table for name, table in sorted(tables.items()) if table.exists()}


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _build_snapshot_sql(table: Table) -> str:
    """Build a SELECT statement over the folders in the table's current snapshot."""
    df = table.read()
    columns = {_quote_identifier(name): dtype for name, dtype in df.dtypes}
    if df.isEmpty():
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in columns.items())} WHERE false"
    select_list = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    path_glob = _quote_identifier(
        escape_glob(table.path) + "/{" + ",".join(table.current_paths()) + "}"
    )
    return f"SELECT {select_list} FROM parquet.{path_glob} WITH ('basePath' = {quote_sql_string(table.path)}, 'mergeSchema' = 'true')"


def publish_views(warehouse: Warehouse) -> None:
    """Make each table, as it is now, a view such as ``gold.candidate_features`` in the session's catalog.

    Each layer is a namespace there, which is created if it is missing. A published table needs no view.
    """
    for name, table in get_stored_tables(warehouse).items():
        if not table.has_current_name():
            release_table_name(warehouse.spark, name)
            warehouse.spark.sql(f"CREATE VIEW {name} AS {_build_snapshot_sql(table)}")


def _compute_column_stats(spark: SparkSession, spec: TableSpec) -> DataFrame:
    df = spark.table(spec.name)
    data_columns = (
        INPUTS[INPUT_BY_BRONZE_TABLE[spec.name]] if spec in BRONZE else spec.columns
    )
    stats = [
        make_struct(
            table_name=spec.name,
            column_name=name,
            data_type=dtype,
            row_count=F.count("*"),
            filled=F.count(name),
        )
        for name, dtype in df.dtypes
        if name in data_columns
    ]
    return aggregate_to_rows(df, stats)


def publish_layers(lake: Lakehouse) -> DataFrame:
    """Publish the bronze, silver and gold tables. Missing tables are built first, bypassing the validation gate.

    Returns each data column's type, row count and non-null count, as read through the catalog.
    """
    lake.adopt_loaded_rows(*BRONZE)
    lake.promote(*(spec for spec in SILVER if not lake.is_stored(spec)))
    lake.rebuild_gold(*(spec for spec in GOLD if not lake.is_stored(spec)))
    specs = [*BRONZE, *SILVER, *GOLD]
    run_concurrently(
        lake.spark, *(lake.warehouse.table(spec).publish for spec in specs)
    )
    return union_all(map(partial(_compute_column_stats, lake.spark), specs))
