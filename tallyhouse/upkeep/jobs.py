"""Entry points for warehouse maintenance and SQL access."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.lakehouse import Lakehouse
from tallyhouse.operators.frames import create_local_df
from tallyhouse.session import run_concurrently
from tallyhouse.upkeep.catalog import publish_layers, publish_views, get_stored_tables
from tallyhouse.warehouse import Table, Warehouse

_OVERVIEW_COLUMNS = {
    "table_name": "string",
    "row_count": "bigint",
    "superseded_folders": "array<string>",
}


def _build_overview(spark: SparkSession, tables: list[Table]) -> DataFrame:
    counts = run_concurrently(spark, *(table.count for table in tables))
    rows = [
        (table.spec.name, count, table.superseded())
        for table, count in zip(tables, counts, strict=True)
    ]
    return create_local_df(spark, rows, _OVERVIEW_COLUMNS)


def list_tables(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the stored tables with their row counts and the superseded version folders that can be expired."""
    return _build_overview(
        spark, list(get_stored_tables(Warehouse(spark, warehouse_dir)).values())
    )


def compact_table(spark: SparkSession, warehouse_dir: str, *, table: str) -> DataFrame:
    """Compact the small files left by repeated appends to a table into larger files."""
    tables = get_stored_tables(Warehouse(spark, warehouse_dir))
    if table not in tables:
        raise ValueError(
            f"The warehouse has no table {table!r}; it has {', '.join(tables) or 'none'}"
        )
    tables[table].compact()
    return _build_overview(spark, [tables[table]])


def publish_warehouse_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish bronze, silver and gold as catalog tables that stay up to date, and return their column statistics."""
    return publish_layers(Lakehouse(spark, data_dir, warehouse_dir))


def run_sql(spark: SparkSession, warehouse_dir: str, *, query: str) -> DataFrame:
    """Answer a Spark SQL query over the stored tables, named like silver.election_results."""
    publish_views(Warehouse(spark, warehouse_dir))
    return spark.sql(query)
