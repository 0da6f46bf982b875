"""Data quality checks that bronze results must pass before promotion, and quarantining of invalid rows."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import (
    all_not_null,
    any_of,
    true_condition_names,
    make_struct,
)
from tallyhouse.functions.numbers import sum_or_zero, nan_to_null
from tallyhouse.operators.frames import (
    aggregate_to_rows,
    conform_to_schema,
    create_local_df,
    union_all,
)
from tallyhouse.operators.groups import with_group_totals
from tallyhouse.operators.ranking import number_rows
from tallyhouse.schemas import (
    BRONZE_RESULTS,
    CANDIDATE_KEY,
    CONTEST_KEY,
    RESULT_FIELDS,
    TableSpec,
    pick_columns,
)
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

FIRST_YEAR, LAST_YEAR = 1950, 2030
SHARE_SUM_TOLERANCE = 5
MAX_FAILED_CONTESTS_PCT = 5

VALIDATION_REPORT = TableSpec(
    "ops.validation_report",
    {
        "check_name": "string",
        "checked": "bigint",
        "failed": "bigint",
        "passed": "boolean",
    },
)
QUARANTINED_RESULTS = TableSpec(
    "quarantine.election_results",
    {**BRONZE_RESULTS.columns, "reasons": "array<string>"},
)
ACCEPTED_RESULTS = TableSpec("bronze.election_results_accepted", BRONZE_RESULTS.columns)


@dataclass(frozen=True)
class Check:
    """A data quality check's required columns and pass criteria.

    Row-level checks set ``offends``, a failure predicate on their single column that is null where not applicable.
    """

    columns: list[str]
    offends: Callable[[Column], Column] | None = None
    tolerated_pct: int = 0
    needs_data: bool = False

    def offence(self) -> Column:
        return self.offends(F.col(self.columns[0]))

    def passes(self, checked: int, failed: int) -> bool:
        return failed * 100 <= checked * self.tolerated_pct and (
            checked > 0 or not self.needs_data
        )


CHECKS = {
    "constituency_not_null": Check(["constituency_name"], F.isnull),
    "vote_share_range": Check(
        ["vote_share"], lambda share: ~nan_to_null(share).between(0, 100)
    ),
    "unique_candidates": Check(CANDIDATE_KEY),
    "vote_share_sum": Check(
        [*CONTEST_KEY, "vote_share"],
        tolerated_pct=MAX_FAILED_CONTESTS_PCT,
        needs_data=True,
    ),
    "position_positive": Check(["position"], lambda position: position <= 0),
    "year_range": Check(
        ["year"], lambda year: ~year.between(FIRST_YEAR, LAST_YEAR), needs_data=True
    ),
}
CHECKED_COLUMNS = sorted(
    {column for check in CHECKS.values() for column in check.columns}
)


class CheckResult(NamedTuple):
    """The number of rows or contests checked, the number that failed, and whether the check passed."""

    check_name: str
    checked: int
    failed: int
    passed: bool


@dataclass(frozen=True)
class ValidationResult:
    """The outcomes of all checks on ``row_count`` rows."""

    outcomes: list[CheckResult]
    row_count: int

    @property
    def passed(self) -> bool:
        return all(outcome.passed for outcome in self.outcomes)

    def report(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.outcomes, VALIDATION_REPORT.columns)

    def store(self, warehouse: Warehouse) -> None:
        warehouse.table(VALIDATION_REPORT).replace(
            self.report(warehouse.spark).coalesce(1)
        )


def contest_share_sums(results: DataFrame) -> DataFrame:
    """Sum vote shares per contest, ignoring null keys, and flag whether each total is within tolerance of 100."""
    share = nan_to_null(F.col("vote_share"))
    within_tolerance = F.col("share_sum").between(
        100 - SHARE_SUM_TOLERANCE, 100 + SHARE_SUM_TOLERANCE
    )
    return (
        results.filter(all_not_null(CONTEST_KEY))
        .groupBy(*CONTEST_KEY)
        .agg(
            F.count("*").alias("candidates"),
            F.count_if(share.isNull()).alias("missing_shares"),
            F.round(sum_or_zero(share), 6).alias("share_sum"),
        )
        .withColumn("within_tolerance", within_tolerance)
    )


def _count_check_failures(results: DataFrame) -> DataFrame:
    """Return one row (check_name, checked, failed) per check."""
    violations = {
        name: check.offence() for name, check in CHECKS.items() if check.offends
    }
    row_metrics = [
        make_struct(check_name=name, checked=F.count(cond), failed=F.count_if(cond))
        for name, cond in violations.items()
    ]
    row_count = F.col("count")
    uniqueness_metrics = make_struct(
        check_name="unique_candidates",
        checked=sum_or_zero(row_count),
        failed=sum_or_zero(F.when(row_count > 1, row_count)),
    )
    share_sum_metrics = make_struct(
        check_name="vote_share_sum",
        checked=F.count("*"),
        failed=F.count_if(~F.col("within_tolerance")),
    )
    return union_all(
        [
            aggregate_to_rows(results, row_metrics),
            aggregate_to_rows(
                results.groupBy(*CANDIDATE_KEY).count(), [uniqueness_metrics]
            ),
            aggregate_to_rows(contest_share_sums(results), [share_sum_metrics]),
        ]
    )


def validate(results: DataFrame) -> ValidationResult:
    """Run all checks. A check with a missing column fails without blocking the others."""
    conformed = conform_to_schema(
        results,
        pick_columns(RESULT_FIELDS, CHECKED_COLUMNS),
        warn_as="The bronze results table",
    )
    counts = {
        name: (checked, failed)
        for name, checked, failed in _count_check_failures(conformed).collect()
    }
    outcomes = []
    for name, check in CHECKS.items():
        checked, failed = counts[name]
        passed = set(check.columns) <= set(results.columns) and check.passes(
            checked, failed
        )
        if not passed:
            log.warning("Check %s failed: %d of %d offend", name, failed, checked)
        outcomes.append(CheckResult(name, checked, failed, passed))
    return ValidationResult(outcomes, row_count=counts["unique_candidates"][0])


def _with_duplicate_stats(results: DataFrame, **aggregates: Column) -> DataFrame:
    """Add ``group_size`` and the named aggregates to rows with a duplicate natural key; other rows get nulls."""
    return with_group_totals(
        results,
        CANDIDATE_KEY,
        aggregates,
        spread_by=["result_id"],
        having=F.col("group_size") > 1,
    )


def find_duplicate_rows(results: DataFrame) -> DataFrame:
    """Return all rows with a duplicate natural key, numbered in load order and flagged if their values conflict."""
    output_columns = ["result_id", *CANDIDATE_KEY, "party", "votes", "source_file"]
    duplicates = materialize(
        _with_duplicate_stats(results)
        .filter("group_size > 1")
        .select(*output_columns, "position")
    )
    compared_values = F.struct("party", "votes", "position")
    flagged = _with_duplicate_stats(
        duplicates, conflicting=F.min(compared_values) != F.max(compared_values)
    )
    numbered = number_rows(flagged, ["result_id"], "copy_no", within=CANDIDATE_KEY)
    return numbered.select(
        *output_columns, F.col("group_size").alias("copies"), "copy_no", "conflicting"
    )


def quarantine(warehouse: Warehouse, results: DataFrame) -> None:
    """Write invalid rows and their failed row-level checks to the quarantine table, and the rest to the accepted table.

    The first row in each group of duplicates passes the uniqueness check.
    """
    violations = {}
    for name, check in CHECKS.items():
        if check.offends:
            violations[name] = check.offence()
        elif name == "unique_candidates":
            violations[name] = F.col("result_id") > F.col("first_id")
    with_stats = _with_duplicate_stats(results, first_id=F.min("result_id"))
    is_invalid = any_of(violations.values())
    invalid_rows = with_stats.filter(is_invalid).withColumn(
        "reasons", true_condition_names(violations)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(QUARANTINED_RESULTS).replace(invalid_rows),
        lambda: warehouse.table(ACCEPTED_RESULTS).replace(
            with_stats.filter(~is_invalid)
        ),
    )
