"""Pre-load audits that detect schema drift and data loss using only the source files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import make_struct, string_array_literal
from tallyhouse.functions.numbers import rupees
from tallyhouse.ingest.affidavits import MONEY_COLUMNS
from tallyhouse.ingest.results import typed_cells
from tallyhouse.operators.frames import aggregate_to_rows
from tallyhouse.quality.checks import CHECKED_COLUMNS
from tallyhouse.schemas import AFFIDAVIT_FIELDS, RESULT_FIELDS, Columns
from tallyhouse.sources.csv_files import (
    split_into_blocks,
    parse_loadable_records,
    with_headers,
)
from tallyhouse.sources.headers import HeaderRules, with_selected_cells
from tallyhouse.sources.landing import select_files, with_kind


def _missing_columns(rules: HeaderRules) -> Column:
    """Return the expected columns missing from a file. ``year`` needs no alias; helper columns are optional."""
    expected = set(rules.aliases.values())
    if rules.source == "affidavits":
        expected.add("year")
    if rules.source == "census":
        expected -= {"level", "name_raw"}
    return F.array_except(string_array_literal(sorted(expected)), rules.columns())


def _unknown_headers(rules: HeaderRules) -> Column:
    return F.filter(
        "headers",
        lambda header: ~F.array_contains(string_array_literal(rules.aliases), header),
    )


def detect_schema_drift(
    files_df: DataFrame, rules_by_kind: Mapping[str, HeaderRules]
) -> DataFrame:
    """Report each CSV file's missing columns and the headers that match no alias."""
    kind = F.col("kind")
    checks = {
        name: F.coalesce(
            *(
                F.when(kind == source, check(rules))
                for source, rules in rules_by_kind.items()
            )
        )
        for name, check in [
            ("missing_columns", _missing_columns),
            ("unknown_headers", _unknown_headers),
        ]
    }
    is_blocking = (kind == "results") & F.arrays_overlap(
        "missing_columns", string_array_literal(CHECKED_COLUMNS)
    )
    headers_df = with_headers(with_kind(files_df).filter(kind.isin(*rules_by_kind)))
    return headers_df.withColumns(checks).select(
        "file_id", "kind", *checks, is_blocking.alias("blocks_validation")
    )


def _extract_raw_cells(
    files_df: DataFrame, rules: HeaderRules, columns: Columns
) -> DataFrame:
    """Return the source's loadable records with each column as a raw string."""
    blocks_df = split_into_blocks(select_files(files_df, rules.source))
    return with_selected_cells(
        parse_loadable_records(blocks_df, rules.layout(columns)), columns
    )


def count_numeric_cast_failures(files_df: DataFrame, rules: HeaderRules) -> DataFrame:
    """Count the non-null values and cast failures in each numeric results column."""
    aggregations = [
        make_struct(
            column_name=name, filled=F.count(name), parsed=F.count(parsed_value)
        )
        for name, parsed_value in typed_cells().items()
        if RESULT_FIELDS[name] != "boolean"
    ]
    counts_df = aggregate_to_rows(
        _extract_raw_cells(files_df, rules, RESULT_FIELDS), aggregations
    )
    return counts_df.withColumn("lost", F.col("filled") - F.col("parsed"))


def count_amount_variants(files_df: DataFrame, rules: HeaderRules) -> DataFrame:
    """Return each distinct raw amount in the affidavit files with its value in rupees and its frequency."""
    return (
        _extract_raw_cells(files_df, rules, AFFIDAVIT_FIELDS)
        .select(F.explode(F.array(*MONEY_COLUMNS)).alias("raw_text"))
        .filter(F.isnotnull("raw_text"))
        .groupBy("raw_text")
        .agg(F.count("*").alias("cells"))
        .select("raw_text", rupees(F.col("raw_text")).alias("rupees"), "cells")
    )
