"""Data profiling for the analysis tables: null counts, summary statistics, histograms and density curves."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import make_struct
from tallyhouse.functions.labels import won
from tallyhouse.functions.numbers import CRORE
from tallyhouse.operators.distributions import (
    describe,
    histogram,
    kernel_density,
    value_counts,
)
from tallyhouse.operators.frames import aggregate_to_rows, create_local_df, union_all
from tallyhouse.schemas import (
    CENSUS_RATES,
    POPULATION_COLUMNS,
    SILVER_RESULTS,
    omit_columns,
)
from tallyhouse.session import materialize

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5
RESULT_MEASURES = [
    name
    for name, dtype in omit_columns(SILVER_RESULTS.columns, "result_id").items()
    if dtype in ("int", "bigint", "double")
]

_BIN_COLUMNS = ["bin", "bin_start", "bin_end", "row_count"]


def _vote_share_for_outcome(outcome: int) -> Column:
    return F.when(won(F.col("position")) == outcome, F.col("vote_share"))


def _log10_amount(amount: Column) -> Column:
    """Return log10 of the amount, clamping amounts below 1 to 1."""
    return F.log10(F.when(amount < 1, 1).otherwise(amount))


def log_preview(name: str, table: DataFrame) -> None:
    for row in table.take(PREVIEW_ROWS):
        log.info("%s: %s", name, row.asDict())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count and null count of every column, in a single pass per table."""
    row_count = F.count("*")
    profiles = []
    for table_name, table in tables.items():
        column_stats = [
            make_struct(
                column_name=name,
                data_type=dtype,
                row_count=row_count,
                null_count=row_count - F.count(name),
            )
            for name, dtype in table.dtypes
        ]
        profiles.append(
            aggregate_to_rows(table, column_stats).select(
                F.lit(table_name).alias("table_name"), "*"
            )
        )
    return union_all(profiles)


def descriptive_statistics(
    results: DataFrame, census: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute count, mean, dispersion and exact quartiles for result and census measures and assets in crore."""
    result_series = {f"results.{name}": F.col(name) for name in RESULT_MEASURES}
    measures = [
        (results, result_series | {"winners.vote_share": _vote_share_for_outcome(1)}),
        (
            census,
            {
                f"census.{name}": F.col(name)
                for name in [*POPULATION_COLUMNS, *CENSUS_RATES]
            },
        ),
        (outcomes, {"assets.total_assets": F.col("total_assets") / CRORE}),
    ]
    stats = describe(
        union_all(value_counts(table, series) for table, series in measures)
    )
    all_series = create_local_df(
        results.sparkSession,
        [(name, *name.split(".")) for _, series in measures for name in series],
        dict.fromkeys(["series", "subject", "column_name"], "string"),
    )
    return all_series.join(stats, "series", "left").fillna(0, ["n"]).drop("series")


def compute_vote_share_histogram(results: DataFrame, bins: int) -> DataFrame:
    """Compute vote share histograms for winners and non-winners using shared bins, each normalized to a density."""
    share_counts = value_counts(
        results,
        {
            "Winner (Pos 1)": _vote_share_for_outcome(1),
            "Non-Winner": _vote_share_for_outcome(0),
        },
    )
    return histogram(materialize(share_counts), bins).withColumnRenamed(
        "series", "outcome"
    )


def log_asset_histogram(outcomes: DataFrame, bins: int) -> DataFrame:
    """Compute a histogram of declared assets on a log10 scale. The result is empty if no amount is positive."""
    asset_counts = materialize(
        value_counts(outcomes, {"assets": F.col("total_assets")})
    )
    any_positive = not asset_counts.filter("value > 0").isEmpty()
    log_asset_counts = asset_counts.filter(F.lit(any_positive)).withColumn(
        "value", _log10_amount(F.col("value"))
    )
    return histogram(log_asset_counts, bins).select(*_BIN_COLUMNS)


def compute_literacy_histogram(census: DataFrame, bins: int) -> DataFrame:
    rate_counts = value_counts(census, {"literacy": F.col("literacy_rate")})
    return histogram(materialize(rate_counts), bins).select(*_BIN_COLUMNS)


def compute_density_curves(
    results: DataFrame, census: DataFrame, outcomes: DataFrame, num_points: int = 200
) -> DataFrame:
    """Compute kernel density estimates for the three histograms. Both vote share curves use the same x-axis."""
    share_series = {
        "winner_share": _vote_share_for_outcome(1),
        "non_winner_share": _vote_share_for_outcome(0),
    }
    counts = union_all(
        [
            value_counts(results, share_series),
            value_counts(
                outcomes, {"log_assets": _log10_amount(F.col("total_assets"))}
            ),
            value_counts(census, {"literacy": F.col("literacy_rate")}),
        ]
    )
    return kernel_density(
        materialize(counts), num_points, on_one_axis=share_series
    ).withColumnRenamed("series", "curve")
