"""The silver layer: cleaned names, standardized parties and states, census rates, and one row per candidate.

Every silver row keeps the id of its source bronze row. Columns missing from bronze are treated as null.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import built_once
from tallyhouse.functions.labels import education_level, yes_or_no
from tallyhouse.functions.names import (
    with_clean_names,
    with_display_names,
    with_name_keys,
)
from tallyhouse.functions.numbers import CRORE, finite, rounded_ratio
from tallyhouse.functions.text import trimmed
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.operators.groups import keep_first, keep_first_by_column
from tallyhouse.operators.joins import AliasLookup
from tallyhouse.operators.sieves import among_repeats
from tallyhouse.schemas import (
    AFFIDAVIT_FIELDS,
    BRONZE_RESULTS,
    CANDIDATE_KEY,
    CENSUS_FIELDS,
    FILE_POSITION_FIELDS,
    SILVER_AFFIDAVITS,
    SILVER_CENSUS,
    SILVER_RESULTS,
    TableSpec,
    pick_columns,
)
from tallyhouse.session import run_concurrently
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each census rate to its (numerator column, denominator column, scale factor).
CENSUS_RATE_SPECS = {
    "literacy_rate": ("total_literate", "total_population", 100),
    "sex_ratio": ("female_population", "male_population", 1000),
    "sc_percentage": ("sc_population", "total_population", 100),
    "st_percentage": ("st_population", "total_population", 100),
    "worker_participation": ("total_workers", "total_population", 100),
}
# Spark sorts by these keys to deduplicate rows with strings, which is fast only if the first key has high cardinality.
_NAME_FIRST_KEY = CANDIDATE_KEY[::-1]


@built_once
def _result_rules() -> dict[str, Column]:
    measures = {
        name: finite(F.col(name))
        for name, dtype in SILVER_RESULTS.columns.items()
        if dtype == "double"
    }
    return {
        "party": trimmed(F.col("party")),
        "deposit_lost": yes_or_no(F.col("deposit_lost")),
        **measures,
    }


@built_once
def _affidavit_rules() -> dict[str, Column]:
    """Build the affidavit cleaning expressions. Null case counts default to 0, while null amounts stay null."""
    cases = F.zeroifnull("criminal_cases")
    serious_cases = F.zeroifnull("serious_criminal_cases")
    return {
        "party": trimmed(F.col("party")),
        "criminal_cases": cases,
        "serious_criminal_cases": serious_cases,
        "has_criminal_case": cases > 0,
        "has_serious_case": serious_cases > 0,
        "education": education_level(F.col("education")),
        "is_crorepati": F.zeroifnull("total_assets") > CRORE,
    }


@built_once
def _census_rules() -> dict[str, Column]:
    return {
        rate: rounded_ratio(F.col(num), F.col(denom), scale)
        for rate, (num, denom, scale) in CENSUS_RATE_SPECS.items()
    }


def keyed_results(
    bronze: DataFrame, parties: AliasLookup, keep: Callable = keep_first_by_column
) -> DataFrame:
    """Return ``silver_results`` with name keys instead of display names, for queries that read only some columns."""
    df = conform_to_schema(
        bronze,
        pick_columns(BRONZE_RESULTS.columns, SILVER_RESULTS.columns),
        warn_as="The bronze results table",
    )
    deduped = keep(with_name_keys(df, "results"), _NAME_FIRST_KEY, "result_id")
    return parties.standardize(deduped.withColumns(_result_rules()), "party")


def silver_results(bronze: DataFrame, parties: AliasLookup) -> DataFrame:
    """Clean results and deduplicate by candidate and contest, keeping the first row loaded."""
    return with_display_names(
        keyed_results(bronze, parties, partial(among_repeats, keep_first))
    )


def keyed_affidavits(
    bronze: DataFrame, parties: AliasLookup, keep: Callable = keep_first_by_column
) -> DataFrame:
    """Return ``silver_affidavits`` with name keys instead of display names, for queries that read only some columns."""
    df = conform_to_schema(
        bronze,
        {"affidavit_id": "bigint", **AFFIDAVIT_FIELDS},
        warn_as="The bronze affidavit table",
    )
    deduped = keep(with_name_keys(df, "affidavits"), _NAME_FIRST_KEY, "affidavit_id")
    return parties.standardize(
        deduped.withColumns(_affidavit_rules()), "party"
    ).selectExpr(*SILVER_AFFIDAVITS.columns)


def silver_affidavits(bronze: DataFrame, parties: AliasLookup) -> DataFrame:
    """Clean affidavits and add an education level and case and wealth flags, keeping each candidate's first filing."""
    return with_display_names(
        keyed_affidavits(bronze, parties, partial(among_repeats, keep_first))
    )


def silver_census(bronze: DataFrame, states: AliasLookup) -> DataFrame:
    """Return populated districts with standardized names and census rates. Duplicate districts are retained."""
    df = conform_to_schema(
        bronze,
        {"census_id": "bigint", **CENSUS_FIELDS},
        warn_as="The bronze census table",
    )
    cleaned = with_clean_names(df.filter("total_population > 0"), "census")
    return states.standardize(
        cleaned.withColumns(_census_rules()), "state_name"
    ).selectExpr(*SILVER_CENSUS.columns)


def deduplicate_by_candidate(
    bronze: DataFrame, source: str, keep: Callable
) -> DataFrame:
    """Keep each candidate's first or last landed bronze row by file and record position, regardless of load order."""
    with_position = bronze.select(
        *CANDIDATE_KEY,
        F.struct(*FILE_POSITION_FIELDS).alias("place"),
        F.struct("*").alias("raw")
    )
    return among_repeats(
        keep, with_name_keys(with_position, source), CANDIDATE_KEY, "place"
    ).select("raw.*")


TRANSFORMS = {
    SILVER_RESULTS.name: silver_results,
    SILVER_AFFIDAVITS.name: silver_affidavits,
    SILVER_CENSUS.name: silver_census,
}


@dataclass(frozen=True)
class PromotionReport:
    """The row counts of a dataset before and after cleaning."""

    table: str
    bronze_rows: int
    silver_rows: int

    @property
    def dropped_rows(self) -> int:
        return self.bronze_rows - self.silver_rows


def promote(
    warehouse: Warehouse, spec: TableSpec, bronze: DataFrame, aliases: AliasLookup
) -> PromotionReport:
    """Overwrite a silver table with the cleaned bronze rows, and report how many were dropped."""
    table = warehouse.table(spec)
    transform = TRANSFORMS[spec.name]
    bronze_rows, _ = run_concurrently(
        warehouse.spark, bronze.count, lambda: table.replace(transform(bronze, aliases))
    )
    report = PromotionReport(spec.name, bronze_rows, table.count())
    log.info(
        "%s: %d bronze rows, %d silver, %d dropped",
        report.table,
        bronze_rows,
        report.silver_rows,
        report.dropped_rows,
    )
    return report
