"""Detect headers and extract records from spreadsheet rows (row_no, cells), where titles may precede the header."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns, string_array_literal
from tallyhouse.functions.text import trimmed
from tallyhouse.operators.joins import join_skewed
from tallyhouse.sources.headers import Layout

LAST_HEADER_ROW = 7
CONFIDENT_SCORE = 5


def _is_header_candidate() -> Column:
    return F.col("row_no").between(0, LAST_HEADER_ROW)


def _with_header_score(sheets: DataFrame, known_headers: Iterable[str]) -> DataFrame:
    """Score each candidate header row by the number of distinct known headers it contains."""
    score = F.size(F.array_intersect("cells", string_array_literal(known_headers)))
    return sheets.withColumn("score", F.when(_is_header_candidate(), score))


def _best_header_agg(value_column: str) -> Column:
    """Build an aggregate that selects the header row along with its ``value_column``.

    Prefers the first row to reach ``CONFIDENT_SCORE``, then the highest-scoring row, then row 0.
    """
    score = F.col("score")
    sort_key = -F.least(score, F.lit(CONFIDENT_SCORE))
    return F.min(
        F.when(
            (score > 0) | (F.col("row_no") == 0),
            F.struct(sort_key, "row_no", value_column),
        )
    ).alias("header")


def detect_headers(sheets: DataFrame, known_headers: Iterable[str]) -> DataFrame:
    """Return each sheet's header row number, score, confidence flag and data row count."""
    row_no = F.col("row_no")
    sheet_stats = (
        _with_header_score(sheets, known_headers)
        .groupBy("sheet_id")
        .agg(
            _best_header_agg("score"),
            F.collect_set(F.when(_is_header_candidate(), row_no)).alias("top_rows"),
            F.count_if(row_no > LAST_HEADER_ROW).alias("lower_rows"),
        )
    )
    header_row, score = (
        F.coalesce(f"header.{field}", F.lit(0)) for field in ("row_no", "score")
    )
    return sheet_stats.select(
        "sheet_id",
        header_row.alias("header_row"),
        score.alias("score"),
        (score >= CONFIDENT_SCORE).alias("confident"),
        (
            F.col("lower_rows") + F.size(F.filter("top_rows", lambda x: x > header_row))
        ).alias("data_rows"),
    )


def extract_sheet_records(
    sheets: DataFrame, sheet_key: str, layout: Layout, known_headers: Iterable[str] = ()
) -> DataFrame:
    """Return each sheet's data rows with the layout's columns. Without known headers, row 0 is the header."""
    headers = (
        _with_header_score(sheets.filter(_is_header_candidate()), known_headers)
        .groupBy(sheet_key)
        .agg(_best_header_agg("cells"))
        .withColumn("headers", F.transform("header.cells", trimmed))
        .select(
            sheet_key,
            F.col("header.row_no").alias("header_row"),
            *alias_columns(layout),
        )
    )
    joined = join_skewed(
        sheets, headers, [sheet_key], spread_by=["row_no"], how="inner"
    )
    return joined.filter("row_no > header_row").drop("header_row")
