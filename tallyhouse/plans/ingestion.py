"""Bronze ingestion pipeline for election results, census data and affidavits."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.affidavits import load_affidavit_files, load_affidavit_pages
from tallyhouse.ingest.bronze import LoadReport
from tallyhouse.ingest.census import load_census_files, load_census_sheets
from tallyhouse.ingest.results import load_results
from tallyhouse.ingest.workbooks import load_workbooks, filter_workbook_files
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.operators.frames import create_local_df
from tallyhouse.plans.retries import with_retry
from tallyhouse.schemas import BRONZE
from tallyhouse.session import run_concurrently
from tallyhouse.warehouse import Table

log = logging.getLogger(__name__)

# Input tables and loaders for each source. Their order determines row precedence.
LOADS: dict[str, dict[str, Callable[..., LoadReport]]] = {
    "results": {"landed_files": load_results},
    "census": {"census_sheets": load_census_sheets, "landed_files": load_census_files},
    "affidavits": {
        "landed_files": load_affidavit_files,
        "affidavit_pages": load_affidavit_pages,
    },
}
COUNT_COLUMNS = {
    "table_name": "string",
    "row_count": "bigint",
    "source_files": "bigint",
    "status": "string",
}


@dataclass(frozen=True)
class IngestionResult:
    """The names of loads that failed after a retry, and one row of post-load counts per bronze table."""

    broken_loads: list[str]
    tables: DataFrame


def _load_source(lake: Lakehouse, source: str) -> list[str]:
    """Run a source's loads sequentially and return the names of those that failed."""
    failed_loads = []
    for table, loader in LOADS[source].items():
        name = f"The load of {source} from {table}"
        if table != "landed_files" and not lake.inputs.has(table):
            log.warning("%s has no input", name)
            continue
        deliveries = (
            lake.landed_files if table == "landed_files" else lake.inputs.read(table)
        )
        if (
            with_retry(
                name,
                partial(
                    loader, lake.warehouse, deliveries, lake.inputs.headers[source]
                ),
            )
            is None
        ):
            failed_loads.append(name)
    return failed_loads


def _load_workbooks(lake: Lakehouse) -> list[str]:
    """Load workbooks. They write to several tables, so this runs after the other loads."""
    name = "The load of workbooks"
    workbooks = filter_workbook_files(lake.landed_files)
    loader = partial(load_workbooks, lake.warehouse, workbooks, lake.inputs.headers)
    return (
        [name] if not workbooks.isEmpty() and with_retry(name, loader) is None else []
    )


def _verify(table: Table) -> tuple[str, int, int, str]:
    row_count, file_count = (
        table.read().agg(F.count("*"), F.count_distinct("source_file")).first()
    )
    if not row_count:
        log.warning("%s holds no rows after the loads", table.spec.name)
    return table.spec.name, row_count, file_count, "OK" if row_count else "EMPTY"


def run_ingestion(lake: Lakehouse) -> IngestionResult:
    """Load new deliveries from the three sources concurrently and verify that each table is non-empty.

    A failed load is retried once and does not block the others. An empty table only logs a warning.
    """
    lake.ready_to_load(*BRONZE).warehouse.create(*BRONZE)
    source_failures = run_concurrently(
        lake.spark, *(partial(_load_source, lake, source) for source in LOADS)
    )
    failed_loads = [*chain.from_iterable(source_failures), *_load_workbooks(lake)]
    counts = run_concurrently(
        lake.spark, *(partial(_verify, lake.warehouse.table(spec)) for spec in BRONZE)
    )
    return IngestionResult(
        failed_loads, create_local_df(lake.spark, counts, COUNT_COLUMNS)
    )
