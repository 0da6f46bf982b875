"""Entry points for ingestion jobs and source data audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import JobFailedError
from tallyhouse.ingest import (
    affidavits,
    audits,
    census,
    folders,
    opendata,
    results,
    workbooks,
)
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.schemas import (
    AFFIDAVIT_FIELDS,
    BRONZE_AFFIDAVITS,
    BRONZE_CENSUS,
    BRONZE_RESULTS,
    CANDIDATE_KEY,
    CENSUS_FIELDS,
    FILE_POSITION_FIELDS,
    PAGE_POSITION_FIELDS,
    RESULT_FIELDS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources import csv_files, html_pages, json_pages, landing, sheets
from tallyhouse.sources.inputs import Inputs


def land_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str, *, folder: str
) -> DataFrame:
    """Land a folder's new and modified files in the warehouse for downstream ingestion."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return landing.ingest_folder(lake.warehouse, folder, lake.highest_file_id())


def ingest_path(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, *, path: str
) -> DataFrame:
    """Load CSV files of any size directly from a file or folder path and return a per-file summary."""
    return folders.load_path(Lakehouse(spark, data_dir, warehouse_dir), path)


def ingest_election_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    file_name: str | None = None,
) -> DataFrame:
    """Load one or all landed results exports and return the bronze table."""
    lake = Lakehouse(spark, data_dir, warehouse_dir).ready_to_load(BRONZE_RESULTS)
    results.load_results(
        lake.warehouse, lake.landed_files, lake.inputs.headers["results"], file_name
    )
    return lake.bronze(BRONZE_RESULTS).select(
        *FILE_POSITION_FIELDS, *RESULT_FIELDS, "source_file"
    )


def ingest_census_sheets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load district rows from the decoded census spreadsheets and return the bronze table."""
    lake = Lakehouse(spark, data_dir, warehouse_dir).ready_to_load(BRONZE_CENSUS)
    census.load_census_sheets(
        lake.warehouse, lake.inputs.read("census_sheets"), lake.inputs.headers["census"]
    )
    return lake.bronze(BRONZE_CENSUS).select(
        "sheet_id", "row_no", *CENSUS_FIELDS, "source_file"
    )


def ingest_census_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    file_name: str | None = None,
) -> DataFrame:
    """Load district rows from one or all census CSV files and return the bronze table."""
    lake = Lakehouse(spark, data_dir, warehouse_dir).ready_to_load(BRONZE_CENSUS)
    census.load_census_files(
        lake.warehouse, lake.landed_files, lake.inputs.headers["census"], file_name
    )
    return lake.bronze(BRONZE_CENSUS).select(
        *FILE_POSITION_FIELDS, *CENSUS_FIELDS, "source_file"
    )


def ingest_affidavit_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    file_name: str | None = None,
) -> DataFrame:
    """Load one or all affidavit exports, converting amounts to rupees, and return the bronze table."""
    lake = Lakehouse(spark, data_dir, warehouse_dir).ready_to_load(BRONZE_AFFIDAVITS)
    affidavits.load_affidavit_files(
        lake.warehouse, lake.landed_files, lake.inputs.headers["affidavits"], file_name
    )
    return lake.bronze(BRONZE_AFFIDAVITS).select(
        *FILE_POSITION_FIELDS, *AFFIDAVIT_FIELDS, "source_file"
    )


def ingest_affidavit_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    year: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load candidates from the crawled pages for one or all election years and return the bronze table."""
    lake = Lakehouse(spark, data_dir, warehouse_dir).ready_to_load(BRONZE_AFFIDAVITS)
    pages_df = lake.inputs.read("affidavit_pages")
    rules = lake.inputs.headers["affidavits"]
    if (
        affidavits.load_affidavit_pages(lake.warehouse, pages_df, rules, year).failed
        and strict
    ):
        raise JobFailedError("No candidate was found on any linked page")
    return lake.bronze(BRONZE_AFFIDAVITS).select(
        *PAGE_POSITION_FIELDS, *AFFIDAVIT_FIELDS, "source_url", "source_file"
    )


def ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    file_name: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Load one or all landed .xlsx workbooks and return the load status of each."""
    lake = Lakehouse(spark, data_dir, warehouse_dir).ready_to_load(
        BRONZE_CENSUS, BRONZE_AFFIDAVITS
    )
    return workbooks.load_workbooks(
        lake.warehouse, lake.landed_files, lake.inputs.headers, file_name, kind
    )


def ingest_excel_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load ``landed_workbooks``, inferring each file's kind from its name, and return a per-file summary."""
    lake = Lakehouse(spark, data_dir, warehouse_dir).ready_to_load(
        BRONZE_CENSUS, BRONZE_AFFIDAVITS
    )
    files_df = lake.inputs.read("landed_workbooks")
    # Workbooks are numbered separately from other landed files, so bronze uses the id's complement to avoid collisions.
    inverted_id = {"file_id": F.bitwise_not("file_id")}
    status_df = workbooks.load_workbooks(
        lake.warehouse, files_df.withColumns(inverted_id), lake.inputs.headers
    )
    loaded_df = status_df.join(
        folders.loaded_per_file(lake.warehouse), "file_id", "left"
    ).withColumns(inverted_id)
    summary_df = files_df.select("file_id", "file_name").join(
        loaded_df.drop("file_name"), "file_id", "left"
    )
    return summary_df.fillna(0, ["sheet_rows", "loaded_rows"])


def ingest_opendata_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    dataset: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load one or all known open datasets from their JSON pages and return one row per record and field."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    records_df = opendata.load_opendata_pages(
        lake.warehouse, lake.inputs.read("opendata_pages"), dataset, table
    )
    return opendata.long_form(records_df, "pull_id", "record_no")


def ingest_opendata_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    file_name: str | None = None,
    table: str = opendata.IMPORT_TABLE,
) -> DataFrame:
    """Load one or all open-data exports into a single table and return one row per record and header."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    records_df = opendata.load_opendata_files(
        lake.warehouse, lake.landed_files, file_name, table
    )
    return opendata.long_form(records_df, *FILE_POSITION_FIELDS)


def append_new_results(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    file_name: str | None = None,
) -> DataFrame:
    """Append candidates that are not yet in bronze and return the action taken for each incoming row."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    incoming_df, _ = run_concurrently(
        spark,
        lambda: results.delivered_results(
            lake.landed_files, lake.inputs.headers["results"], file_name
        ),
        lambda: lake.adopt_loaded_rows(BRONZE_RESULTS),
    )
    actions_df = results.append_new_candidates(lake.warehouse, incoming_df)
    return actions_df.select(*FILE_POSITION_FIELDS, *CANDIDATE_KEY, "votes", "action")


def landed_file_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the kind, text encoding and size of each landed file."""
    return landing.build_file_catalog(
        Lakehouse(spark, data_dir, warehouse_dir).landed_files
    )


def landed_csv_cells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the numbered records of all recognised CSV files, with every cell as a string."""
    files_df = landing.with_kind(Lakehouse(spark, data_dir, warehouse_dir).landed_files)
    blocks_df = csv_files.split_into_blocks(files_df.filter(F.isnotnull("kind")))
    return csv_files.parse_all_records(blocks_df).select(
        *FILE_POSITION_FIELDS, "cells", "overlong"
    )


def landed_schema_drift(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the missing columns and unknown headers of each landed CSV file."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return audits.detect_schema_drift(lake.landed_files, lake.inputs.headers)


def number_coercion_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the source values that fail to cast in each numeric results column."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return audits.count_numeric_cast_failures(
        lake.landed_files, lake.inputs.headers["results"]
    )


def parse_declared_money(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each distinct raw amount in the affidavit exports with its value in whole rupees."""
    lake = Lakehouse(spark, data_dir, warehouse_dir)
    return audits.count_amount_variants(
        lake.landed_files, lake.inputs.headers["affidavits"]
    )


def sheet_header_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header row of each census spreadsheet."""
    inputs = Inputs(spark, data_dir)
    return sheets.detect_headers(
        inputs.read("census_sheets"), inputs.headers["census"].aliases
    )


def constituency_links(
    spark: SparkSession, data_dir: str, *, year: int | None = None
) -> DataFrame:
    """Extract constituency links from the crawled index pages, along with the page fetched for each."""
    return html_pages.extract_constituency_links(
        Inputs(spark, data_dir).read("affidavit_pages"), year
    )


def candidate_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate table rows from the crawled constituency pages."""
    return html_pages.extract_candidate_table_rows(
        Inputs(spark, data_dir).read("affidavit_pages")
    )


def opendata_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each open-data pull against its declared total."""
    return json_pages.pull_completeness(Inputs(spark, data_dir).read("opendata_pages"))
