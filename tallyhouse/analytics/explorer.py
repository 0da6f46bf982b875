"""Candidate explorer: filtering, pagination, display labels and JSON export for the gold candidate table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of, any_of, alias_columns, make_struct
from tallyhouse.functions.labels import initials, party_class
from tallyhouse.operators.frames import aggregate_to_rows, create_local_df
from tallyhouse.operators.ranking import SortOrder, number_rows, with_rank
from tallyhouse.schemas import CANDIDATE_KEY, GOLD_CANDIDATES, GOLD_IDS, omit_columns

MIN_PER_PAGE = 10
MAX_PER_PAGE = 200
USUAL_PER_PAGE = 50
# Pages ending within this many rows use a top-k query; deeper pages use a distributed sort.
SHALLOW_ROWS = 10_000
SUMMARY_COLUMNS = [
    *GOLD_IDS,
    *CANDIDATE_KEY,
    "party",
    "criminal_cases",
    "education",
    "won",
]


@dataclass(frozen=True)
class Page:
    """Pagination parameters: a 1-based page number and a page size."""

    number: int = 1
    size: int = USUAL_PER_PAGE

    def __post_init__(self):
        if self.number < 1:
            raise ValueError(f"page must be 1 or more, not {self.number}")
        if not MIN_PER_PAGE <= self.size <= MAX_PER_PAGE:
            raise ValueError(
                f"per_page must be from {MIN_PER_PAGE} to {MAX_PER_PAGE}, not {self.size}"
            )


def _listing_sort_order() -> SortOrder:
    return [
        F.desc("year"),
        F.asc_nulls_last("state_name"),
        "constituency_name",
        *GOLD_IDS,
    ]


def _build_search_pattern(spark: SparkSession, search: str) -> str:
    """Build a case-insensitive regex and validate it so that an invalid pattern fails before any job starts."""
    pattern = f"(?iu){search}"
    try:
        create_local_df(spark, [("",)], {"text": "string"}).select(
            F.col("text").rlike(pattern)
        ).first()
    except PySparkException as error:
        raise ValueError(
            f"The search text {search!r} is not a valid regular expression"
        ) from error
    return pattern


def matching(
    spark: SparkSession,
    state: str | None = None,
    party: str | None = None,
    year: int | None = None,
    search: str | None = None,
) -> Column:
    """Build a predicate combining the equality filters with a regex ``search`` on candidate or constituency name.

    Omitted or empty filters are ignored.
    """
    filters = {"state_name": state, "party": party, "year": year}
    conditions = [F.col(column) == value for column, value in filters.items() if value]
    if search:
        pattern = _build_search_pattern(spark, search)
        conditions.append(
            F.col("candidate_name").rlike(pattern)
            | F.col("constituency_name").rlike(pattern)
        )
    return all_of(conditions)


def compute_pagination_totals(
    features: DataFrame, requests: Mapping[str, tuple[Column, Page]]
) -> DataFrame:
    """Count matching rows, total pages and rows on the requested page for each named request, in a single pass."""
    summaries = []
    for name, (condition, page) in requests.items():
        total = F.count_if(condition)
        offset = min((page.number - 1) * page.size, 2**62)
        summary = make_struct(
            request=name,
            page=F.lit(page.number).cast("bigint"),
            per_page=page.size,
            total=total,
            total_pages=F.ceil(total / page.size),
            page_rows=F.least(
                F.greatest(total - offset, F.lit(0)), F.lit(page.size)
            ).cast("int"),
        )
        summaries.append(summary)
    return aggregate_to_rows(
        features.filter(any_of(condition for condition, _ in requests.values())),
        summaries,
    )


def paginate(rows: DataFrame, page: Page) -> DataFrame:
    """Return one page of gold rows, latest election first, with ``row_no``, ``page``, ``total`` and ``total_pages``.

    ``rows`` is scanned twice.
    """
    end_row = page.number * page.size
    if end_row <= SHALLOW_ROWS:
        ranked = with_rank(rows, _listing_sort_order(), top=end_row)
    else:
        ranked = number_rows(rows, _listing_sort_order(), "rank")
    page_rows = ranked.filter(F.col("rank").between(end_row - page.size + 1, end_row))
    return page_rows.withColumn("total", rows.agg(F.count("*")).scalar()).select(
        F.col("rank").cast("bigint").alias("row_no"),
        F.lit(page.number).cast("bigint").alias("page"),
        "total",
        F.ceil(F.col("total") / page.size).alias("total_pages"),
        *rows.columns,
    )


def export_pages(
    features: DataFrame, folder: str, per_page: int = USUAL_PER_PAGE
) -> DataFrame:
    """Write all rows with their row and page numbers to a new directory of globally sorted JSON files.

    Nulls are written as empty strings. Returns the exported rows with ``record`` serialized as a JSON string.
    """
    # Cast to variant so that a field can hold a number in one row and an empty string in another.
    empty_string = F.lit("").cast("variant")
    fields = {
        name: F.coalesce(F.col(name).cast("variant"), empty_string)
        for name in omit_columns(GOLD_CANDIDATES.columns, *GOLD_IDS)
    }
    pages = number_rows(features, _listing_sort_order(), "row_no").select(
        "row_no",
        F.ceil(F.col("row_no") / per_page).alias("page_no"),
        *GOLD_IDS,
        F.struct(*alias_columns(fields)).alias("record"),
    )
    pages.write.json(folder, ignoreNullFields=False)
    return pages.withColumn("record", F.to_json("record"))


def build_display_rows(features: DataFrame) -> DataFrame:
    """Derive the initials, party colour class and labels that the explorer displays for each candidate."""
    cases = F.col("criminal_cases")
    return features.select(
        *GOLD_IDS,
        "candidate_name",
        "party",
        initials(F.col("candidate_name")).alias("initials"),
        party_class(F.col("party")).alias("party_class"),
        F.concat(cases, F.when(cases == 1, " case").otherwise(" cases")).alias(
            "cases_label"
        ),
        F.coalesce(F.nullif("education", F.lit("")), F.lit("Not Declared")).alias(
            "education_label"
        ),
        F.when(F.col("won") == 1, "WON").otherwise("LOST").alias("result_label"),
    )
