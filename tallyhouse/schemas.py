"""Schemas and keys for the input tables and the tables that the jobs write."""

from collections.abc import Iterable
from dataclasses import dataclass

# Ordered mapping of column name to Spark SQL type.
Columns = dict[str, str]


@dataclass(frozen=True)
class TableSpec:
    """A stored table's name (``layer.name``), schema, partitioning and sort order.

    An ``open_ended`` table also accepts extra columns on write.
    """

    name: str
    columns: Columns
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    open_ended: bool = False


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def pick_columns(columns: Columns, names: Iterable[str]) -> Columns:
    return {name: columns[name] for name in names}


def omit_columns(columns: Columns, *names: str) -> Columns:
    return {name: data_type for name, data_type in columns.items() if name not in names}


SEAT_KEY = ["state_name", "constituency_name"]
CONTEST_KEY = ["year", *SEAT_KEY]
CANDIDATE_KEY = [*CONTEST_KEY, "candidate_name"]
# Crawled affidavits have no state, so the key for joining them to results omits it.
AFFIDAVIT_JOIN_KEY = ["year", "constituency_name", "candidate_name"]
GOLD_IDS = ["affidavit_id", "result_id", "census_id"]

POPULATION_COLUMNS = ["total_population", "male_population", "female_population"]
CENSUS_COUNTS = [
    *POPULATION_COLUMNS,
    "total_literate",
    "male_literate",
    "female_literate",
    "sc_population",
    "st_population",
    "total_workers",
]
CENSUS_RATES = [
    "literacy_rate",
    "sex_ratio",
    "sc_percentage",
    "st_percentage",
    "worker_participation",
]

RESULT_FIELDS = {
    "year": "int",
    "state_name": "string",
    "constituency_name": "string",
    "constituency_no": "int",
    "constituency_type": "string",
    "candidate_name": "string",
    "sex": "string",
    "party": "string",
    "votes": "bigint",
    "vote_share": "double",
    "position": "int",
    "deposit_lost": "string",
    "electors": "bigint",
    "turnout_percentage": "double",
    "valid_votes": "bigint",
    "n_cand": "int",
    "margin": "bigint",
    "margin_percentage": "double",
    "candidate_type": "string",
    "incumbent": "boolean",
    "recontest": "boolean",
    "declared_education": "string",
    "election_type": "string",
    "assembly_no": "int",
    "month": "int",
    "poll_no": "int",
    "enop": "double",
}
AFFIDAVIT_FIELDS = {
    **pick_columns(RESULT_FIELDS, CANDIDATE_KEY),
    "party": "string",
    "criminal_cases": "int",
    "serious_criminal_cases": "int",
    "education": "string",
    "total_assets": "bigint",
    "total_liabilities": "bigint",
}
CENSUS_FIELDS = {
    **dict.fromkeys(
        ["state_code", "district_code", "state_name", "district_name"], "string"
    ),
    **dict.fromkeys(CENSUS_COUNTS, "bigint"),
}
PROFILE_FIELDS = {
    "party": "string",
    "education": "string",
    "criminal_cases": "int",
    "serious_criminal_cases": "int",
    "total_assets": "double",
    "total_liabilities": "double",
    "total_population": "bigint",
    **dict.fromkeys(CENSUS_RATES, "double"),
    "electors": "double",
    "turnout_percentage": "double",
    "total_candidates": "int",
}
LOAD_METADATA_FIELDS = {"source_file": "string", "loaded_at": "timestamp"}
FILE_POSITION_FIELDS = {"file_id": "bigint", "row_no": "int"}
PAGE_POSITION_FIELDS = {
    "index_page_id": "bigint",
    "link_no": "int",
    "table_no": "int",
    "row_no": "int",
}
DELIVERED_FILE_FIELDS = {
    "file_id": "bigint",
    "file_name": "string",
    "content": "binary",
    "landed_at": "timestamp",
}

INPUTS: dict[str, Columns] = {
    "election_results": {
        "result_id": "bigint",
        **RESULT_FIELDS,
        **LOAD_METADATA_FIELDS,
    },
    "candidate_affidavits": {
        "affidavit_id": "bigint",
        **AFFIDAVIT_FIELDS,
        "source_url": "string",
        **LOAD_METADATA_FIELDS,
    },
    "census_districts": {
        "census_id": "bigint",
        **CENSUS_FIELDS,
        **LOAD_METADATA_FIELDS,
    },
    "landed_files": DELIVERED_FILE_FIELDS,
    "landed_workbooks": DELIVERED_FILE_FIELDS,
    "census_sheets": {
        "sheet_id": "bigint",
        "file_name": "string",
        "row_no": "int",
        "cells": "array<string>",
    },
    "affidavit_pages": {
        "page_id": "bigint",
        "url": "string",
        "page_type": "string",
        "year": "int",
        "status": "int",
        "html": "string",
        "fetched_at": "timestamp",
    },
    "opendata_pages": {
        "response_id": "bigint",
        "pull_id": "bigint",
        "dataset": "string",
        "resource_id": "string",
        "page_no": "int",
        "status": "int",
        "body": "string",
        "fetched_at": "timestamp",
    },
    "candidate_profiles": {
        "profile_id": "bigint",
        **PROFILE_FIELDS,
        "submitted_at": "timestamp",
    },
    "party_aliases": {"alias": "string", "party": "string"},
    "state_aliases": {"alias": "string", "state_name": "string"},
    "header_aliases": {"source": "string", "header": "string", "column_name": "string"},
}

# Files loaded directly from their path are recorded without content.
LANDED_FILES = TableSpec("landing.files", {**DELIVERED_FILE_FIELDS, "path": "string"})

BRONZE_RESULTS = TableSpec(
    "bronze.election_results",
    {
        **INPUTS["election_results"],
        **FILE_POSITION_FIELDS,
        "unlisted_columns": "map<string,string>",
    },
)
BRONZE_AFFIDAVITS = TableSpec(
    "bronze.candidate_affidavits",
    {**INPUTS["candidate_affidavits"], "file_id": "bigint", **PAGE_POSITION_FIELDS},
)
BRONZE_CENSUS = TableSpec(
    "bronze.census_demographics",
    {**INPUTS["census_districts"], "sheet_id": "bigint", **FILE_POSITION_FIELDS},
)
BRONZE = (BRONZE_RESULTS, BRONZE_CENSUS, BRONZE_AFFIDAVITS)

SILVER_RESULTS = TableSpec(
    "silver.election_results",
    {
        "result_id": "bigint",
        **omit_columns(RESULT_FIELDS, "assembly_no", "month", "poll_no", "enop"),
        "deposit_lost": "boolean",
    },
    partition_by="year",
)
SILVER_AFFIDAVITS = TableSpec(
    "silver.candidate_affidavits",
    {
        "affidavit_id": "bigint",
        **pick_columns(
            AFFIDAVIT_FIELDS,
            [*CANDIDATE_KEY, "party", "criminal_cases", "serious_criminal_cases"],
        ),
        "has_criminal_case": "boolean",
        "has_serious_case": "boolean",
        **pick_columns(
            AFFIDAVIT_FIELDS, ["education", "total_assets", "total_liabilities"]
        ),
        "is_crorepati": "boolean",
    },
    partition_by="year",
)
SILVER_CENSUS = TableSpec(
    "silver.census_demographics",
    {
        "census_id": "bigint",
        **pick_columns(
            CENSUS_FIELDS, ["state_name", "district_name", *POPULATION_COLUMNS]
        ),
        **dict.fromkeys(CENSUS_RATES, "double"),
    },
)
SILVER = (SILVER_RESULTS, SILVER_CENSUS, SILVER_AFFIDAVITS)

GOLD_CANDIDATES = TableSpec(
    "gold.candidate_features",
    {
        **dict.fromkeys(GOLD_IDS, "bigint"),
        **AFFIDAVIT_FIELDS,
        "is_crorepati": "boolean",
        **pick_columns(SILVER_CENSUS.columns, ["total_population", *CENSUS_RATES]),
        **pick_columns(RESULT_FIELDS, ["electors", "turnout_percentage"]),
        "total_candidates": "int",
        "won": "int",
    },
    partition_by="year",
    sort_by=("state_name",),
)
GOLD_STATES = TableSpec(
    "gold.candidate_features_state",
    {
        "result_id": "bigint",
        **pick_columns(RESULT_FIELDS, CANDIDATE_KEY),
        "won": "int",
        **pick_columns(RESULT_FIELDS, ["party", "position", "votes", "vote_share"]),
        **pick_columns(
            RESULT_FIELDS, ["constituency_type", "electors", "turnout_percentage"]
        ),
        **pick_columns(AFFIDAVIT_FIELDS, ["criminal_cases", "serious_criminal_cases"]),
        "has_criminal_case": "boolean",
        "has_serious_case": "boolean",
        "education": "string",
        "total_assets": "bigint",
        "log_total_assets": "double",
        "total_liabilities": "bigint",
        "is_crorepati": "boolean",
        **{f"district_{rate}": "double" for rate in CENSUS_RATES},
        "log_district_population": "double",
    },
    partition_by="year",
    sort_by=("state_name",),
)
GOLD = (GOLD_CANDIDATES, GOLD_STATES)
