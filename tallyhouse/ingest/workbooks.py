"""Load census, affidavit and open-data Excel workbooks into their bronze tables."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.affidavits import append_filed_declarations
from tallyhouse.ingest.census import load_census_sheets
from tallyhouse.ingest.opendata import append_filed_records, file_layout
from tallyhouse.operators.merge import filter_new_rows
from tallyhouse.schemas import AFFIDAVIT_FIELDS, BRONZE_AFFIDAVITS, FILE_POSITION_FIELDS
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.headers import HeaderRules
from tallyhouse.sources.landing import filter_files_by_name, infer_kind_from_name
from tallyhouse.sources.sheets import extract_sheet_records
from tallyhouse.sources.workbooks import parse_workbooks
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def filter_workbook_files(files: DataFrame) -> DataFrame:
    """Select Excel files. Unsupported legacy .xls files are included so they are reported, not silently skipped."""
    return files.filter(F.col("file_name").rlike(r"\.xlsx?\z"))


def _load_census(
    warehouse: Warehouse, grids: DataFrame, rules: Mapping[str, HeaderRules]
) -> None:
    load_census_sheets(warehouse, grids, rules["census"], delivery="file_id")


def _load_affidavits(
    warehouse: Warehouse, grids: DataFrame, rules: Mapping[str, HeaderRules]
) -> None:
    new_df = filter_new_rows(grids, warehouse.table(BRONZE_AFFIDAVITS), ["file_id"])
    header_rules = rules["affidavits"]
    records_df = extract_sheet_records(
        new_df, "file_id", header_rules.layout(AFFIDAVIT_FIELDS), header_rules.aliases
    )
    append_filed_declarations(warehouse, records_df.orderBy(*FILE_POSITION_FIELDS))


def _load_opendata(
    warehouse: Warehouse, grids: DataFrame, rules: Mapping[str, HeaderRules]
) -> None:
    append_filed_records(
        warehouse, extract_sheet_records(grids, "file_id", file_layout())
    )


LOADS = {
    "census": _load_census,
    "affidavits": _load_affidavits,
    "opendata": _load_opendata,
}


def load_workbooks(
    warehouse: Warehouse,
    files: DataFrame,
    rules: Mapping[str, HeaderRules],
    file_name: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Load the first sheet of one or all workbooks, skipping those already loaded.

    Unless given, ``kind`` is inferred from each file name. A corrupt workbook is skipped entirely and
    doesn't block the others. Returns one row per workbook with its non-empty row count or its ``error``.
    """
    if kind is not None and kind not in LOADS:
        raise ValueError(
            f"Unknown kind of workbook {kind!r}; the known ones are {', '.join(LOADS)}"
        )
    file_kind = F.lit(kind) if kind else infer_kind_from_name()
    workbooks_df = (
        filter_files_by_name(files, file_name)
        if file_name
        else filter_workbook_files(files)
    )
    parsed_df = parse_workbooks(workbooks_df.filter(file_kind.isin(*LOADS)))
    grids_df = materialize(
        parsed_df.filter(F.isnotnull("error") | F.exists("cells", F.isnotnull))
    )
    status_df = materialize(
        grids_df.groupBy("file_id", "file_name")
        .agg(F.count("row_no").alias("sheet_rows"), F.max("error").alias("error"))
        .withColumn("kind", file_kind)
    )

    def load_kind(kind: str) -> None:
        kind_status_df = status_df.filter(F.col("kind") == kind)
        file_count, error_count = kind_status_df.agg(
            F.count("*"), F.count("error")
        ).first()
        if error_count:
            log.warning(
                "%d of %d %s workbooks are unreadable and were left out",
                error_count,
                file_count,
                kind,
            )
        if file_count > error_count:
            readable_df = kind_status_df.filter(F.isnull("error")).select("file_id")
            LOADS[kind](
                warehouse,
                grids_df.join(readable_df, "file_id", "left_semi").drop("error"),
                rules,
            )

    run_concurrently(warehouse.spark, *(partial(load_kind, kind) for kind in LOADS))
    return status_df.select("file_id", "file_name", "kind", "sheet_rows", "error")
