"""Names such as ``gold.candidate_features`` in the session's catalog, by which other tools find stored tables.

They are external tables, so taking a name away deletes no file.
"""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyhouse.schemas import TableSpec

_SOURCE_PROPERTY = "tallyhouse.source"


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_registered_location(
    spark: SparkSession, name: str
) -> tuple[str | None, str | None]:
    """Return the (location, version) that ``register_table`` last recorded for this table, or (None, None)."""
    if not spark.catalog.tableExists(name):
        return None, None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    return tuple(json.loads(properties.get(_SOURCE_PROPERTY, "[null, null]")))


def release_table_name(spark: SparkSession, name: str) -> None:
    """Create the namespace if needed and drop the named view or table. Raise if no warehouse registered the table."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.partition('.')[0]}")
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    elif get_registered_location(spark, name)[0]:
        spark.sql(f"DROP TABLE {name}")
    else:
        raise ValueError(
            f"The catalog already has a table {name} that no warehouse published"
        )


def register_table(
    spark: SparkSession,
    spec: TableSpec,
    schema: StructType,
    location: str,
    version: str,
) -> None:
    """Register the Parquet files at ``location`` as an external table."""
    release_table_name(spark, spec.name)
    partition_clause = (
        f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {spec.name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION {quote_sql_string(location)}"
        f" TBLPROPERTIES ('{_SOURCE_PROPERTY}' = {quote_sql_string(json.dumps([location, version]))})"
    )
    if spec.partition_by:
        spark.catalog.recoverPartitions(spec.name)
