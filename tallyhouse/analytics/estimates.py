"""Approximate aggregations for very large tables, using fixed-size sketches that can be merged across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_not_null, alias_columns
from tallyhouse.operators.frames import create_local_df, union_all

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
REGISTER_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

DISTINCT_COUNT_COLUMNS = {
    "constituencies": "constituency_name",
    "candidate_names": "candidate_name",
    "parties": "party",
}
ASSET_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}


def distinct_counts(results: DataFrame) -> DataFrame:
    """Count rows and estimate distinct constituencies, candidate names and parties, per year and for ``all`` years.

    HyperLogLog sketches are built once per year and merged to produce the overall row.
    """
    # Prefix each value because the sketch ignores empty strings.
    sketches = {
        name: F.hll_sketch_agg(F.concat(F.lit("="), column), REGISTER_BITS)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    }
    yearly_sketches = results.groupBy("year").agg(
        F.count("*").alias("row_count"), *alias_columns(sketches)
    )
    periods = F.array_compact(F.array(F.lit("all"), F.col("year").cast("string")))
    default_total = create_local_df(
        results.sparkSession, [("all", 0)], {"period": "string", "row_count": "bigint"}
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name, True))
        for name in DISTINCT_COUNT_COLUMNS
    }
    return (
        union_all(
            [yearly_sketches.withColumn("period", F.explode(periods)), default_total]
        )
        .groupBy("period")
        .agg(F.sum("row_count").alias("row_count"), *alias_columns(estimates))
    )


def estimate_asset_quantiles(affidavits: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and approximate quantiles of declared assets by year and party."""
    asset_stats = (
        affidavits.filter(all_not_null(["year", "party", "total_assets"]))
        .groupBy("year", "party")
        .agg(
            F.count("*").alias("n"),
            F.min("total_assets").alias("min_assets"),
            F.percentile_approx(
                "total_assets", list(ASSET_QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("estimates"),
            F.max("total_assets").alias("max_assets"),
        )
    )
    # Clamp to the exact min and max: the sketch stores doubles, which lose precision above 2^53.
    quantiles = {
        name: F.least(F.greatest(F.get("estimates", index), "min_assets"), "max_assets")
        for index, name in enumerate(ASSET_QUANTILES)
    }
    return asset_stats.select(
        "year", "party", "n", "min_assets", *alias_columns(quantiles), "max_assets"
    )
