"""Ranks, row numbers and running totals.

A window function sorts each group in a single task. To scale to groups of any size, rows are range-partitioned
instead; each partition is processed independently and then offset by the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.operators.joins import join_null_safe
from tallyhouse.session import materialize

SortOrder = Sequence[Column | str]


def with_rank(report: DataFrame, order: SortOrder, top: int | None = None) -> DataFrame:
    """Prepend a 1-based ``rank`` column to a small report, or to the first ``top`` rows of any table.

    Without ``top``, all rows move to a single partition, which is fine for one row per state or education level.
    """
    if top is not None:
        report = report.orderBy(*order).limit(top)
    return report.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def _sorted_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition, sort and materialize the rows. Range bounds are sampled and could change if recomputed."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    position_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_rows.withColumns(position_columns))


def _sum_preceding_slices(amount: str, within: Sequence[str]) -> Column:
    return F.sum(amount).over(Window.partitionBy(*within).orderBy("_slice")) - F.col(
        amount
    )


def number_rows(
    rows: DataFrame, order: SortOrder, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers, globally or ``within`` each group."""
    partitioned = _sorted_slices(rows, [*within, *order])
    partition_keys = [*within, "_slice"]
    stats = partitioned.groupBy(*partition_keys).agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_start")
    )
    offsets = stats.select(
        *partition_keys,
        (_sum_preceding_slices("_rows", within) - F.col("_start") + 1).alias("_shift"),
    )
    if not within:
        # Safe to broadcast: there is only one row per shuffle partition.
        offsets = F.broadcast(offsets)
    numbered = join_null_safe(partitioned, offsets, partition_keys).withColumn(
        name, F.col("_serial") + F.col("_shift")
    )
    return numbered.drop("_slice", "_serial", "_shift")


def running_totals(rows: DataFrame, group: str, order: str, *amounts: str) -> DataFrame:
    """For each amount, add the inclusive cumulative sum ``running_<amount>`` and the group sum ``total_<amount>``.

    The group and amount columns must be non-null.
    """
    partitioned = _sorted_slices(rows, [group, order])
    partition_keys = [group, "_slice"]
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *alias_columns({amount: F.sum(amount) for amount in amounts})
    )
    offsets = {
        f"_before_{amount}": _sum_preceding_slices(amount, [group])
        for amount in amounts
    }
    totals = {
        f"total_{amount}": F.sum(amount).over(Window.partitionBy(group))
        for amount in amounts
    }
    joined = partitioned.join(
        subtotals.select(*partition_keys, *alias_columns(offsets | totals)),
        partition_keys,
    )
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"running_{name}": F.col(f"_before_{name}") + F.sum(name).over(window)
        for name in amounts
    }
    return joined.withColumns(running_sums).drop("_slice", "_serial", *offsets)
