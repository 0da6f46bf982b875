"""Audit reports that map raw values to their cleaned forms, for maintaining the cleaning rules and alias tables.

Rows are aggregated first, so each distinct value is cleaned only once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import education_level
from tallyhouse.functions.names import NAME_RULES, with_clean_names
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.text import trimmed
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import AliasLookup


def _extract_name_variants(source: str, bronze: DataFrame) -> DataFrame:
    # Each grouping set populates one name column, which then goes through the source's standard cleaning rules.
    fields = list(NAME_RULES[source])
    counts = bronze.groupingSets([[field] for field in fields], *fields).agg(
        F.count("*").alias("row_count")
    )
    raw_names = counts.withColumn("raw_name", F.coalesce(*fields)).filter(
        F.isnotnull("raw_name")
    )
    return with_clean_names(raw_names, source).select(
        F.lit(source).alias("source"),
        F.coalesce(*(F.when(F.isnotnull(field), field) for field in fields)).alias(
            "field"
        ),
        "raw_name",
        F.coalesce(*fields).alias("clean_name"),
        "row_count",
    )


def count_name_variants(bronze_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct raw name with its cleaned form and row count."""
    return union_all(
        _extract_name_variants(source, bronze)
        for source, bronze in bronze_by_source.items()
    )


def map_education_variants(affidavits: DataFrame) -> DataFrame:
    """Return each distinct raw education value with its mapped level and row count."""
    counts = affidavits.groupBy("education").agg(F.count("*").alias("row_count"))
    return counts.select(
        "education", education_level(F.col("education")).alias("bucket"), "row_count"
    )


def audit_party_variants(
    results: DataFrame, affidavits: DataFrame, parties: AliasLookup
) -> DataFrame:
    """Return each party name variant in bronze with its canonical name, an alias match flag, and row counts."""
    sources = {"result_rows": results, "affidavit_rows": affidavits}
    occurrences = union_all(
        df.select("party", F.lit(1).alias(count_col))
        for count_col, df in sources.items()
    )
    counts = (
        occurrences.filter(F.isnotnull("party"))
        .groupBy("party")
        .agg(*(sum_or_zero(c).alias(c) for c in sources))
    )
    return parties.look_up(
        counts.withColumn("bare", trimmed(F.col("party"))), "bare", "standard"
    ).select(
        F.col("party").alias("raw_party"),
        F.coalesce("standard", "bare").alias("party"),
        F.isnotnull("standard").alias("mapped"),
        *sources,
    )


def rows_per_state(silver: DataFrame) -> DataFrame:
    return silver.groupBy("state_name").count()


def audit_state_alignment(
    results: DataFrame, affidavits: DataFrame, census: DataFrame, states: AliasLookup
) -> DataFrame:
    """Aggregate each source's ``rows_per_state`` by canonical state name. Census names are already standardized."""
    sources = {
        "result_rows": results,
        "affidavit_rows": affidavits,
        "census_rows": census,
    }
    counts = union_all(
        df.withColumnRenamed("count", count_col) for count_col, df in sources.items()
    )
    original_name = F.col("state_name")
    canonical_name = F.coalesce(
        F.when(F.isnull("census_rows"), F.col("standard")), original_name
    )
    return (
        states.look_up(
            counts.filter(original_name.isNotNull()), "state_name", "standard"
        )
        .withColumns(
            {
                "state_name": canonical_name,
                "renamed_result_rows": F.when(
                    canonical_name != original_name, F.col("result_rows")
                ),
            }
        )
        .groupBy("state_name")
        .agg(
            *(
                sum_or_zero(count_col).alias(count_col)
                for count_col in [*sources, "renamed_result_rows"]
            )
        )
        .withColumn("lacks_census", F.expr("result_rows > 0 AND census_rows = 0"))
    )
