"""Helpers to reshape DataFrames, conform them to a schema, and create or collect small ones."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import Columns, to_ddl

log = logging.getLogger(__name__)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_values(
    values: Mapping[str, Column | str], name_column: str, value_column: str
) -> Column:
    """Build a ``select`` expression that unpivots each row into one (name, value) row per entry in ``values``."""
    stack_args = [arg for name, value in values.items() for arg in (F.lit(name), value)]
    return F.stack(F.lit(len(values)), *stack_args).alias(name_column, value_column)


def aggregate_to_rows(
    rows: DataFrame, aggregate_structs: Iterable[Column]
) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass over ``rows``."""
    return rows.agg(F.array(*aggregate_structs).alias("records")).select(
        F.inline("records")
    )


def conform_to_schema(
    rows: DataFrame, columns: Columns, warn_as: str | None = None
) -> DataFrame:
    """Select exactly the declared columns, in order and cast to their declared types.

    Missing columns are filled with null. If ``warn_as`` is set, a warning lists them under that dataset name.
    """
    actual_types = dict(rows.dtypes)
    missing_columns = [name for name in columns if name not in actual_types]
    if missing_columns and warn_as:
        log.warning(
            "%s lacks the columns %s; they are taken as null",
            warn_as,
            ", ".join(missing_columns),
        )
    if list(actual_types.items()) == list(columns.items()):
        return rows
    return rows.selectExpr(
        *(
            (
                name
                if actual_types.get(name) == dtype
                else f"CAST({name if name in actual_types else 'NULL'} AS {dtype}) AS {name}"
            )
            for name, dtype in columns.items()
        )
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python workers and has a known size."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise instead of truncating if it has more than ``limit`` rows."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return collected_rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
