"""Skew-resistant group operations that never shuffle a whole group to one task.

These use aggregations, so Spark partially aggregates before the shuffle: each input task emits one row per
key, regardless of how many duplicates the key has. Key comparisons are null-safe.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import built_once, alias_columns
from tallyhouse.operators.joins import join_skewed


def _keep_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[Column, str], Column],
    id_column: str,
) -> DataFrame:
    value_struct = F.struct(*(column for column in rows.columns if column not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_fn(value_struct, id_column).alias("_kept")
    )
    return deduplicated.selectExpr(
        *(column if column in keys else f"_kept.{column}" for column in rows.columns)
    )


def keep_first(rows: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ID. IDs must be unique and non-null."""
    return _keep_one_per_key(rows, keys, F.min_by, id_column)


def keep_last(rows: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ID."""
    return _keep_one_per_key(rows, keys, F.max_by, id_column)


@built_once
def _first_value(column: str, id_column: str) -> Column:
    return (
        F.min(column) if column == id_column else F.min_by(column, id_column)
    ).alias(column)


def keep_first_by_column(
    rows: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return the same rows as ``keep_first``, using a separate aggregate for each column.

    This is slower when all columns are needed, but much faster for reports that benefit from column pruning.
    """
    agg_exprs = [
        _first_value(column, id_column) for column in rows.columns if column not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).selectExpr(*rows.columns)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add ``group_size`` and the named aggregates of each row's group, like a window over ``keys``.

    Groups that fail the ``having`` condition get nulls instead, which keeps the aggregate side of the join small.
    ``rows`` is scanned twice. The ``spread_by`` columns are used to salt skewed groups.
    """
    group_totals = rows.groupBy(*keys).agg(
        F.count("*").alias("group_size"), *alias_columns(aggregates)
    )
    if having is not None:
        group_totals = group_totals.filter(having)
    return join_skewed(rows, group_totals, keys, spread_by, size_column="group_size")
