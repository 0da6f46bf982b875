"""Propagate result corrections through the layers, and repair census codes stored in name columns."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.curate import gold
from tallyhouse.curate.silver import deduplicate_by_candidate, silver_results
from tallyhouse.functions.columns import all_of, alias_columns
from tallyhouse.ingest.results import load_result_files
from tallyhouse.lakehouse import Lakehouse
from tallyhouse.operators.groups import keep_last
from tallyhouse.operators.joins import join_null_safe, join_skewed
from tallyhouse.operators.merge import Footprint, replace_groups, upsert
from tallyhouse.operators.sieves import Lookup
from tallyhouse.schemas import (
    BRONZE_RESULTS,
    CANDIDATE_KEY,
    AFFIDAVIT_JOIN_KEY,
    GOLD,
    GOLD_CANDIDATES,
    GOLD_STATES,
    SILVER,
    SILVER_AFFIDAVITS,
    SILVER_RESULTS,
    TableSpec,
    omit_columns,
)
from tallyhouse.session import (
    materialize,
    materialize_all,
    run_concurrently,
    materialize_to_parquet,
)
from tallyhouse.sources.landing import select_files
from tallyhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

DATA_COLUMNS = list(omit_columns(SILVER_RESULTS.columns, "result_id"))
_NUMERIC_CODE_PATTERN = r"\A[0-9]+(\.0)?\z"
_GEO_LEVELS = ("state", "district")


def ingest_corrections(
    lake: Lakehouse, file_name: str | None, *required_tables: TableSpec
) -> DataFrame:
    """Idempotently append landed results to bronze and return each candidate's last row, cleaned, with its bronze id.

    The silver ``required_tables`` must be persisted first, so that they don't already include the corrections.
    """
    lake.require(*required_tables)
    lake.adopt_loaded_rows(BRONZE_RESULTS)
    files = select_files(lake.landed_files, "results", file_name)
    load_result_files(lake.warehouse, files, lake.inputs.headers["results"])
    incoming = join_skewed(
        lake.bronze(BRONZE_RESULTS),
        files.select("file_id"),
        ["file_id"],
        ["row_no"],
        "inner",
    )
    latest = materialize_to_parquet(
        deduplicate_by_candidate(incoming, "results", keep_last), "corrections"
    )
    return materialize(silver_results(latest, lake.inputs.parties))


def merge_corrections(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into the silver results by candidate key, preserving the ``result_id`` of existing rows.

    Returns the merged table with each row's action: inserted, updated or unchanged.
    """
    table = warehouse.table(SILVER_RESULTS)
    has_changed = ~all_of(
        F.equal_null(column, f"stored.{column}") for column in DATA_COLUMNS
    )
    actions = upsert(
        table, corrections, CANDIDATE_KEY, replaces=has_changed, keeping=["result_id"]
    )
    merged = Lookup.of(actions, CANDIDATE_KEY).join(table.read(), "left")
    return merged.select(*DATA_COLUMNS, "action").fillna({"action": "unchanged"})


def _update_gold(lake: Lakehouse, candidates: Footprint) -> None:
    """Recompute these candidates' gold rows, including unchanged ones so that a rerun completes an interrupted run."""
    silver = (lake.warehouse.read(spec) for spec in (SILVER_RESULTS, SILVER_AFFIDAVITS))
    results, affidavits = materialize_all(*map(candidates.matches, silver))

    def update_candidates() -> None:
        matches = gold.filings(results, affidavits, how="inner")
        features = gold.candidate_features(
            matches, gold.key_districts_by_constituency(lake.census)
        )
        replace_groups(
            lake.warehouse.table(GOLD_CANDIDATES), features, AFFIDAVIT_JOIN_KEY
        )

    def update_states() -> None:
        features = gold.state_features(
            gold.candidacies(results, affidavits), lake.census
        )
        replace_groups(lake.warehouse.table(GOLD_STATES), features, CANDIDATE_KEY)

    run_concurrently(lake.spark, update_candidates, update_states)


def propagate_corrections(lake: Lakehouse, file_name: str | None = None) -> DataFrame:
    """Propagate landed results through bronze and silver into both gold tables.

    Returns the updated candidate features with each row's ``change``: inserted, updated or unchanged.
    """
    corrections = ingest_corrections(lake, file_name, *SILVER)
    lake.rebuild_gold(*(spec for spec in GOLD if not lake.is_stored(spec)))
    join_keys = ["affidavit_id", "state_name", "census_id"]
    # Writes never delete files, so this DataFrame still reads the previous snapshot after the update.
    previous = lake.warehouse.read(GOLD_CANDIDATES)
    merge_corrections(lake.warehouse, corrections)
    candidates = Footprint.of(corrections, AFFIDAVIT_JOIN_KEY, partition_by="year")
    _update_gold(lake, candidates)
    current = lake.warehouse.read(GOLD_CANDIDATES)
    before = candidates.matches(previous).select(
        *join_keys, F.struct("*").alias("before")
    )
    is_unchanged = all_of(
        F.equal_null(column, f"before.{column}") for column in GOLD_CANDIDATES.columns
    )
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    compared = join_null_safe(candidates.matches(current), before, join_keys, "left")
    unaffected = candidates.others(current).withColumn("change", F.lit("unchanged"))
    return compared.select(
        *GOLD_CANDIDATES.columns, change_type.alias("change")
    ).unionByName(unaffected)


def repair_census_codes(census: DataFrame) -> DataFrame:
    """Move numeric codes from name to code columns, for files where all names are numeric and all codes are null."""
    flags, repairs = {}, {}
    for level in _GEO_LEVELS:
        code, name, is_moved = (
            F.col(f"{level}_{suffix}") for suffix in ("code", "name", "moved")
        )
        flags[f"{level}_moved"] = F.bool_and(name.rlike(_NUMERIC_CODE_PATTERN)) & (
            F.count(code) == 0
        )
        repairs[f"{level}_code"] = F.when(is_moved, name).otherwise(code)
        repairs[f"{level}_name"] = F.when(~is_moved, name)
    files = materialize(
        census.groupBy("source_file")
        .agg(*alias_columns(flags))
        .filter("state_moved OR district_moved")
    )
    for file in files.toLocalIterator():
        levels = " and ".join(level for level in _GEO_LEVELS if file[f"{level}_moved"])
        log.warning(
            "%s holds %s codes in place of names; they were moved",
            file.source_file,
            levels,
        )
    flagged = join_skewed(
        census, files, ["source_file"], spread_by=["census_id"]
    ).fillna(False, list(flags))
    return flagged.select("census_id", *alias_columns(repairs), *flags)
