"""Bronze to silver as one job, in which failed validation blocks the results but not the other datasets.

Every task's outcome is stored when it ends, so that another process can take up an unfinished run.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.curate.silver import promote
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.operators.frames import create_local_df
from tallyhouse.plans.retries import with_retry
from tallyhouse.quality.checks import ACCEPTED_RESULTS, quarantine, validate
from tallyhouse.schemas import (
    BRONZE_RESULTS,
    SILVER,
    SILVER_AFFIDAVITS,
    SILVER_CENSUS,
    SILVER_RESULTS,
    TableSpec,
)
from tallyhouse.session import run_concurrently
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

TASK_LOG = TableSpec(
    "ops.curation_tasks",
    {
        "run": "int",
        "attempt": "int",
        "task": "string",
        "status": "string",
        "row_count": "bigint",
        "ended_at": "timestamp",
    },
)
VALIDATE_TASK = "validate_election_results"
VERIFY_TASK = "verify_silver_counts"
MAX_ATTEMPTS = 2
DONE_STATUSES = ("success", "kept")

# A task returns a success flag and the number of rows it checked or wrote.
Task = Callable[[], tuple[bool, int]]


@dataclass(frozen=True)
class Curation:
    """A run's result: whether all silver tables were built and are non-empty, and the task log for all attempts."""

    passed: bool
    tasks: DataFrame


def _read_run_tasks(warehouse: Warehouse, run_number: int) -> DataFrame:
    return (
        warehouse.read(TASK_LOG)
        .filter(F.col("run") == run_number)
        .drop("run", "ended_at")
    )


@dataclass
class _Attempt:
    """One attempt of a run. ``finished`` holds the row counts of already successful tasks, which are not rerun.

    If this attempt was interrupted, the tasks in ``ended`` retain their recorded status.
    """

    lake: Lakehouse
    run: int
    number: int
    finished: dict[str, int] = field(default_factory=dict)
    ended: dict[str, str] = field(default_factory=dict)

    def _step(self, name: str, task: Task, allowed: bool = True) -> bool:
        """Run a task unless it is already complete or blocked, record its status, and return whether it succeeded.

        A task that raises twice is recorded as failed with a null row count.
        """
        if name in self.ended:
            return self.ended[name] in DONE_STATUSES
        if name in self.finished:
            status, row_count = "kept", self.finished[name]
        elif not allowed:
            status, row_count = "skipped", None
        else:
            succeeded, row_count = with_retry(name, task) or (False, None)
            status = "success" if succeeded else "failed"
        log.info(
            "Curation run %d, attempt %d: %s %s", self.run, self.number, name, status
        )
        entry = [(self.run, self.number, name, status, row_count, datetime.now(UTC))]
        self.lake.warehouse.table(TASK_LOG).append(
            create_local_df(self.lake.spark, entry, TASK_LOG.columns)
        )
        return status in DONE_STATUSES

    def _transform(self, name: str, spec: TableSpec) -> bool:
        return self._step(name, lambda: (True, self.lake.promote(spec)[0].silver_rows))

    def _gate_and_transform(self, results: DataFrame) -> bool:
        warehouse = self.lake.warehouse

        def validate_results() -> tuple[bool, int]:
            validation = validate(results)
            validation.store(warehouse)
            return validation.passed, validation.row_count

        def transform() -> tuple[bool, int]:
            return (
                True,
                promote(
                    warehouse, SILVER_RESULTS, results, self.lake.inputs.parties
                ).silver_rows,
            )

        return self._step(
            "transform_election_results",
            transform,
            allowed=self._step(VALIDATE_TASK, validate_results),
        )

    def _verify(self) -> tuple[bool, int]:
        counts = run_concurrently(
            self.lake.spark, *(self.lake.warehouse.table(spec).count for spec in SILVER)
        )
        return all(counts), sum(counts)

    def curate(self, results: DataFrame) -> Curation:
        success_flags = run_concurrently(
            self.lake.spark,
            lambda: self._gate_and_transform(results),
            lambda: self._transform("transform_census", SILVER_CENSUS),
            lambda: self._transform("transform_affidavits", SILVER_AFFIDAVITS),
        )
        passed = self._step(VERIFY_TASK, self._verify, allowed=all(success_flags))
        return Curation(passed, _read_run_tasks(self.lake.warehouse, self.run))


def _get_last_run_number(warehouse: Warehouse) -> int:
    table = warehouse.table(TASK_LOG)
    return table.read().agg(F.max("run")).first()[0] if table.exists() else 0


def run_curation(lake: Lakehouse) -> Curation:
    """Start a new run: validate, rebuild the silver tables not blocked by validation, and verify them."""
    lake.warehouse.create(*SILVER)
    attempt = _Attempt(lake, run=_get_last_run_number(lake.warehouse) + 1, number=1)
    return attempt.curate(lake.bronze(BRONZE_RESULTS, as_stored=True))


def resume_curation(lake: Lakehouse) -> Curation:
    """Resume the latest run without rerunning successful tasks. If no run exists, start one first.

    If validation failed, the invalid rows are quarantined and the remaining rows are revalidated.
    This is a no-op if the run has already written all its tables or completed its second attempt.
    """
    warehouse = lake.warehouse
    if not lake.is_stored(TASK_LOG):
        run_curation(lake)
    run_number = _get_last_run_number(warehouse)
    # Safe to collect: there are only five rows per attempt.
    history = _read_run_tasks(warehouse, run_number).collect()
    finished = {row.task: row.row_count for row in history if row.status == "success"}
    failed_checks = {
        row.task
        for row in history
        if row.status == "failed" and row.row_count is not None
    }
    ended = {row.task: row.status for row in history if row.attempt == MAX_ATTEMPTS}
    if VERIFY_TASK in {*finished, *failed_checks, *ended}:
        return Curation(VERIFY_TASK in finished, _read_run_tasks(warehouse, run_number))

    results = lake.bronze(BRONZE_RESULTS, as_stored=True)
    if VALIDATE_TASK in failed_checks:
        if VALIDATE_TASK not in finished:
            quarantine(warehouse, lake.bronze(BRONZE_RESULTS))
        missing_columns = set(BRONZE_RESULTS.columns) - set(results.columns)
        results = warehouse.read(ACCEPTED_RESULTS).drop(*missing_columns)
    return _Attempt(lake, run_number, MAX_ATTEMPTS, finished, ended).curate(results)
