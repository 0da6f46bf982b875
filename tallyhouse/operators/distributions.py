"""Exact summary statistics, histograms and density curves for a small number of named numeric series.

All of them build on ``value_counts``, so the source table is scanned once and even a heavily skewed
value collapses to a single row.
"""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns, string_array_literal
from tallyhouse.operators.ranking import running_totals
from tallyhouse.session import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
CELLS_PER_BANDWIDTH = 128
# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
KERNEL_RADIUS = 39


def value_counts(df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    """Count occurrences of each non-null value per named numeric column, returning (series, value, copies) rows."""
    values = F.array(*(column.cast("double") for column in series.values()))
    exploded_df = df.select(F.posexplode(values).alias("place", "value")).filter(
        F.isnotnull("value")
    )
    counts = exploded_df.groupBy("place", "value").agg(F.count("*").alias("copies"))
    return counts.select(
        F.get(string_array_literal(series), "place").alias("series"), "value", "copies"
    )


def _sample_stddev(mean: Column) -> Column:
    value, frequency = F.col("value"), F.col("copies")
    sum_of_squares = F.when(
        F.min(value) < F.max(value), F.sum(frequency * (value - mean) ** 2)
    ).otherwise(0.0)
    return F.sqrt(F.try_divide(sum_of_squares, F.sum(frequency) - 1))


def _quantile(probability: float) -> Column:
    """Linearly interpolate the sorted values at zero-based position ``(n - 1) * probability``."""
    position = (F.col("total_copies") - 1) * probability
    cumulative_count = F.col("running_copies")
    lower = F.min(F.when(cumulative_count > F.floor(position), F.col("value")))
    upper = F.min(F.when(cumulative_count > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def describe(counts: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each non-empty series.

    Spark's exact ``percentile`` would process each series in a single task; here the sort is distributed.
    ``extra_aggregates`` reuse that sort and can reference each value's ``running_copies`` and ``total_copies``.
    """
    weighted_df = counts.withColumn("mass", F.col("value") * F.col("copies"))
    mean = F.col("total_mass") / F.col("total_copies")
    aggregates = {
        "n": F.sum("copies"),
        "mean": F.max(mean),
        "std": _sample_stddev(mean),
        "min": F.min("value"),
        **{name: _quantile(probability) for name, probability in QUARTILES.items()},
        "max": F.max("value"),
        **extra_aggregates,
    }
    return (
        running_totals(weighted_df, "series", "value", "copies", "mass")
        .groupBy("series")
        .agg(*alias_columns(aggregates))
    )


def _join_series_stats(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Broadcast-join a small table of statistics that has one row per series."""
    return df.join(F.broadcast(stats_df), "series")


def _compute_series_extents(counts: DataFrame, axis: Column) -> DataFrame:
    """Compute each series' count ``n`` and ``mean``, and the range (lo, hi) of all series sharing its axis."""
    axis_window = Window.partitionBy(axis)
    return counts.groupBy("series").agg(
        F.sum("copies").alias("n"),
        (F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias("mean"),
        F.min(F.min("value")).over(axis_window).alias("lo"),
        F.max(F.max("value")).over(axis_window).alias("hi"),
    )


def _densify_grid(
    stats_df: DataFrame, amounts_df: DataFrame, index_column: str, grid_size: int
) -> DataFrame:
    """Return one row per series and grid index, with the series' statistics and summed ``amount`` (0 if absent)."""
    grid_df = stats_df.withColumn(
        index_column, F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
    )
    totals_df = amounts_df.groupBy("series", index_column).agg(
        F.sum("amount").alias("amount")
    )
    return grid_df.join(totals_df, ["series", index_column], "left").fillna(
        0, ["amount"]
    )


def histogram(counts: DataFrame, bins: int) -> DataFrame:
    """Compute histograms with equal-width bins over the combined range of all series, including empty bins.

    The maximum value falls in the last bin, and a zero-width range is padded by 0.5 on both sides.
    Densities are normalized so that each series integrates to 1. ``counts`` is scanned twice.
    """
    lo, hi = F.col("lo"), F.col("hi")
    padding = F.when(lo == hi, 0.5).otherwise(0.0)
    stats_df = materialize(
        _compute_series_extents(counts, axis=F.lit("joint")).withColumns(
            {"lo": lo - padding, "hi": hi + padding}
        )
    )
    bin_index = F.least(
        F.floor((F.col("value") - lo) / (hi - lo) * bins), F.lit(bins - 1)
    )
    binned_df = _join_series_stats(counts, stats_df).withColumns(
        {"bin": bin_index.cast("int"), "amount": F.col("copies")}
    )
    bin_width = (hi - lo) / bins
    bin_start = lo + F.col("bin") * bin_width
    return _densify_grid(stats_df, binned_df, "bin", bins).select(
        "series",
        "bin",
        bin_start.alias("bin_start"),
        (bin_start + bin_width).alias("bin_end"),
        F.col("amount").alias("row_count"),
        (F.col("amount") / (bin_width * F.col("n"))).alias("density"),
    )


def kernel_density(
    counts: DataFrame, num_points: int, on_one_axis: Collection[str] = ()
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth on a uniform grid over each series' range.

    Series in ``on_one_axis`` use their combined range, and constant series are omitted. There is no sampling:
    values are binned into cells much narrower than the bandwidth, and each cell contributes only to nearby
    points, so kernel evaluation cost barely grows with table size. ``counts`` is scanned three times.
    """
    value, frequency, lo, bandwidth = (
        F.col(name) for name in ("value", "copies", "lo", "bandwidth")
    )
    extents_df = _compute_series_extents(
        counts, axis=F.when(~F.col("series").isin(*on_one_axis), F.col("series"))
    )
    scott_bandwidth = _sample_stddev(F.col("mean")) * F.col("n") ** -0.2
    stats_df = (
        _join_series_stats(counts, extents_df)
        .groupBy(*extents_df.columns)
        .agg(scott_bandwidth.alias("bandwidth"))
    )
    stats_df = materialize(stats_df.filter(bandwidth > 0))

    cell_index = F.floor((value - F.col("mean")) / bandwidth * CELLS_PER_BANDWIDTH)
    cells_df = (
        _join_series_stats(counts, stats_df)
        .groupBy(*stats_df.columns, cell_index.alias("cell"))
        .agg(
            F.sum(frequency).alias("copies"),
            (F.sum(value * frequency) / F.sum(frequency)).alias("value"),
        )
    )
    step = (F.col("hi") - lo) / (num_points - 1)
    first_point = F.greatest(
        F.floor((value - KERNEL_RADIUS * bandwidth - lo) / step), F.lit(0)
    )
    last_point = F.least(
        F.ceil((value + KERNEL_RADIUS * bandwidth - lo) / step), F.lit(num_points - 1)
    )
    cell_points_df = cells_df.withColumn(
        "point", F.explode(F.sequence(first_point.cast("int"), last_point.cast("int")))
    )
    x = lo + F.col("point") * step
    kernels_df = cell_points_df.withColumn(
        "amount", frequency * F.exp(-0.5 * ((x - value) / bandwidth) ** 2)
    )
    density = F.col("amount") / (F.col("n") * bandwidth * math.sqrt(math.tau))
    grid_df = _densify_grid(stats_df, kernels_df, "point", num_points)
    return grid_df.select("series", "point", x.alias("x"), density.alias("density"))
