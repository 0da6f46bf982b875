"""Streaming queries and their micro-batch handlers.

Each query checkpoints to the warehouse and resumes from there on restart. Spark replays an interrupted
micro-batch, so every handler here is idempotent.
By default a query processes available data and stops; with a ``trigger_interval`` such as "1 minute", it keeps running.
"""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.analytics.dashboard import compute_win_rates
from tallyhouse.curate.gold import (
    candidate_features,
    filings,
    key_districts_by_constituency,
)
from tallyhouse.curate.silver import TRANSFORMS, deduplicate_by_candidate
from tallyhouse.functions.columns import all_of, alias_columns
from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.ingest.affidavits import load_affidavit_files
from tallyhouse.ingest.results import load_result_files
from tallyhouse.lakehouse import BRONZE_BY_SILVER_TABLE, Lakehouse
from tallyhouse.model.requests import validate_requests, with_predictions
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.operators.groups import keep_first
from tallyhouse.operators.joins import AliasLookup, SizedFrame, join_skewed
from tallyhouse.operators.merge import (
    Footprint,
    filter_new_rows,
    replace_groups,
    upsert,
)
from tallyhouse.operators.sieves import Lookup
from tallyhouse.quality.checks import CHECKS
from tallyhouse.schemas import (
    BRONZE_AFFIDAVITS,
    BRONZE_RESULTS,
    CANDIDATE_KEY,
    FILE_POSITION_FIELDS,
    AFFIDAVIT_JOIN_KEY,
    GOLD_CANDIDATES,
    SILVER_AFFIDAVITS,
    SILVER_RESULTS,
    TableSpec,
    omit_columns,
)
from tallyhouse.session import materialize, materialize_all, run_concurrently
from tallyhouse.sources.headers import HeaderRules
from tallyhouse.sources.landing import select_files, filter_result_files
from tallyhouse.warehouse import FILE_COLUMN, Warehouse

# Maps columns of the per-file quality report to the row-level checks whose violations they count.
VIOLATION_CHECKS = {
    "null_constituencies": "constituency_not_null",
    "bad_shares": "vote_share_range",
    "bad_positions": "position_positive",
    "bad_years": "year_range",
}
FILE_QUALITY = TableSpec(
    "ops.quality_by_file",
    {
        "source_file": "string",
        **dict.fromkeys(["row_count", *VIOLATION_CHECKS], "bigint"),
        "passed": "boolean",
        "last_loaded_at": "timestamp",
    },
)
PARTY_STANDINGS = TableSpec(
    "gold.party_standings",
    {
        "year": "int",
        "party": "string",
        "candidates": "bigint",
        "wins": "bigint",
        "win_rate": "double",
    },
)
FILE_STANDINGS = TableSpec(
    "ops.standings_by_file",
    {"gold_file": "string", **omit_columns(PARTY_STANDINGS.columns, "win_rate")},
)
PREDICTION_RESPONSES = TableSpec(
    "serving.answers",
    {
        "profile_id": "bigint",
        "submitted_at": "timestamp",
        "status": "string",
        "errors": "array<string>",
        "prediction": "string",
        "win_probability": "double",
    },
)


def _start_query(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: handler(batch)
    )
    writer = writer.option("checkpointLocation", warehouse.folder("streams", name))
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def ingest_results(
    warehouse: Warehouse,
    files: DataFrame,
    rules: HeaderRules,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load results exports into bronze as they land, exactly once per file id."""
    load_batch = partial(load_result_files, warehouse, rules=rules)
    return _start_query(
        warehouse,
        "ingest_results",
        filter_result_files(files),
        load_batch,
        trigger_interval,
    )


def merge_into_silver(
    warehouse: Warehouse, spec: TableSpec, parties: AliasLookup, bronze: DataFrame
) -> DataFrame:
    """Clean a batch and upsert it into a silver table, keeping the lowest id per key; return the cleaned batch."""
    table = warehouse.table(spec)
    cleaned = TRANSFORMS[spec.name](bronze, parties)
    if table.is_blank():
        table.replace(cleaned)
        return table.read()
    cleaned = materialize(cleaned)
    id_column = next(iter(spec.columns))
    upsert(
        table,
        cleaned,
        CANDIDATE_KEY,
        replaces=F.col(id_column) < F.col(f"stored.{id_column}"),
    )
    return cleaned


def maintain_silver_results(
    warehouse: Warehouse,
    results: DataFrame,
    parties: AliasLookup,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the silver results so they match a full rebuild from all rows seen so far."""
    merge_batch = partial(merge_into_silver, warehouse, SILVER_RESULTS, parties)
    return _start_query(
        warehouse, "silver_results", results, merge_batch, trigger_interval
    )


def count_violations_by_file(results: DataFrame) -> DataFrame:
    """Count row-level check violations per source file in a batch or streaming DataFrame."""
    violation_counts = {
        column: F.count_if(CHECKS[check].offence())
        for column, check in VIOLATION_CHECKS.items()
    }
    return (
        results.groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            *alias_columns(violation_counts),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("passed", all_of(F.col(column) == 0 for column in VIOLATION_CHECKS))
    )


def track_quality(
    warehouse: Warehouse, results: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the per-file quality report. Counts are kept in Spark's state store, one row per source file."""

    def upsert_batch(updates: DataFrame) -> None:
        # The state store has a fixed number of partitions; coalesce to avoid writing a file for each.
        updates = materialize(
            updates.coalesce(warehouse.spark.sparkContext.defaultParallelism)
        )
        has_more_rows = F.col("row_count") > F.col("stored.row_count")
        upsert(
            warehouse.table(FILE_QUALITY),
            updates,
            ["source_file"],
            replaces=has_more_rows,
        )

    return _start_query(
        warehouse,
        "quality_by_file",
        count_violations_by_file(results),
        upsert_batch,
        trigger_interval,
    )


def refresh_standings(warehouse: Warehouse) -> None:
    """Refresh the party standings from gold. Counts are stored per gold file, so only new files are read."""
    gold_table = warehouse.table(GOLD_CANDIDATES)
    counts_table = warehouse.table(FILE_STANDINGS)
    current_files = gold_table.files()
    processed_files = {
        file for (file,) in counts_table.read().select("gold_file").distinct().collect()
    }
    removed_files = create_local_df(
        warehouse.spark, zip(processed_files - current_files), {"gold_file": "string"}
    )
    new_counts = compute_win_rates(
        gold_table.read_paths(current_files - processed_files),
        FILE_COLUMN,
        "year",
        "party",
    ).withColumnRenamed(FILE_COLUMN, "gold_file")
    counts_table.replace(
        counts_table.read()
        .join(removed_files, "gold_file", "left_anti")
        .unionByName(new_counts.drop("win_rate"))
    )
    totals = {name: F.sum(name) for name in ("candidates", "wins")}
    standings = (
        counts_table.read()
        .filter(F.isnotnull("party"))
        .groupBy("year", "party")
        .agg(*alias_columns(totals))
    )
    win_rate = rounded_ratio(F.col("wins"), F.col("candidates"))
    warehouse.table(PARTY_STANDINGS).replace(standings.withColumn("win_rate", win_rate))


def update_gold(
    warehouse: Warehouse, districts: SizedFrame, candidates: DataFrame | None = None
) -> None:
    """Update gold and the standings from silver for the given candidates, or for all if no standings exist yet.

    The candidates' gold rows are overwritten, which removes anything derived from superseded silver rows.
    Callers pass the whole batch, not just the changed rows, so a replay completes a batch that failed between writes.
    """
    silver_dfs = [warehouse.read(SILVER_RESULTS), warehouse.read(SILVER_AFFIDAVITS)]
    if warehouse.table(PARTY_STANDINGS).exists():
        silver_dfs = materialize_all(
            *map(
                Footprint.of(
                    candidates, AFFIDAVIT_JOIN_KEY, partition_by="year"
                ).matches,
                silver_dfs,
            )
        )
    features = candidate_features(filings(*silver_dfs, how="inner"), districts)
    replace_groups(warehouse.table(GOLD_CANDIDATES), features, AFFIDAVIT_JOIN_KEY)
    refresh_standings(warehouse)


def update_standings(
    warehouse: Warehouse, districts: SizedFrame, parties: AliasLookup, batch: DataFrame
) -> None:
    """Merge a batch of bronze results and affidavits into silver, then update gold and the standings."""
    cleaned_dfs = run_concurrently(
        warehouse.spark,
        lambda: merge_into_silver(
            warehouse, SILVER_RESULTS, parties, batch.filter("result_id IS NOT NULL")
        ),
        lambda: merge_into_silver(
            warehouse,
            SILVER_AFFIDAVITS,
            parties,
            batch.filter("affidavit_id IS NOT NULL"),
        ),
    )
    update_gold(warehouse, districts, union_all(cleaned_dfs))


def maintain_party_standings(
    warehouse: Warehouse,
    results: DataFrame,
    affidavits: DataFrame,
    census: DataFrame,
    parties: AliasLookup,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the gold candidates and the win rates per year and party from two bronze streams."""
    process_batch = partial(
        update_standings, warehouse, key_districts_by_constituency(census), parties
    )
    return _start_query(
        warehouse,
        "party_standings",
        union_all([results, affidavits]),
        process_batch,
        trigger_interval,
    )


def merge_files_into_silver(
    lake: Lakehouse, source: str, spec: TableSpec, file_ids: DataFrame
) -> DataFrame:
    """Upsert the bronze rows of the given files into silver and return the cleaned rows.

    Rows without a file id take precedence; the rest rank by file id and row number. Row ids reflect load order instead,
    so the positions of existing rows from later files are looked up in bronze. As long as files arrive in order,
    the scan skips all other bronze data.
    """
    table = lake.warehouse.table(spec)
    id_column = next(iter(spec.columns))
    (min_file_id,) = file_ids.agg(F.min("file_id")).first()
    recent_bronze = lake.warehouse.read(BRONZE_BY_SILVER_TABLE[spec.name]).filter(
        F.col("file_id") >= F.lit(min_file_id)
    )
    incoming = join_skewed(recent_bronze, file_ids, ["file_id"], ["row_no"], "inner")
    deduplicated = materialize(deduplicate_by_candidate(incoming, source, keep_first))
    positions = recent_bronze.select(
        id_column, F.struct(*FILE_POSITION_FIELDS).alias("place")
    )
    cleaned = materialize(
        TRANSFORMS[spec.name](deduplicated, lake.inputs.parties).join(
            positions, id_column
        )
    )
    existing = (
        Footprint.of(cleaned, CANDIDATE_KEY, spec.partition_by)
        .matches(table.read())
        .join(positions, id_column)
    )
    existing = materialize(
        existing.select(*CANDIDATE_KEY, F.col("place").alias("holder_place"))
    )
    updates = Lookup.of(existing, CANDIDATE_KEY).join(cleaned, "left")
    upsert(
        table, updates, CANDIDATE_KEY, replaces=F.col("place") < F.col("holder_place")
    )
    return cleaned.drop("place")


def carry_batch_to_gold(
    lake: Lakehouse, districts: SizedFrame, files: DataFrame
) -> None:
    """Load a batch of files into bronze, then update silver and gold, each from the previous layer's stored rows."""
    files = materialize(files)

    def load_and_merge(
        source: str, spec: TableSpec, loader: Callable, source_files: DataFrame
    ) -> DataFrame:
        loader(lake.warehouse, source_files, lake.inputs.headers[source])
        return merge_files_into_silver(
            lake, source, spec, source_files.select("file_id")
        )

    cleaned_dfs = run_concurrently(
        lake.spark,
        partial(
            load_and_merge,
            "results",
            SILVER_RESULTS,
            load_result_files,
            filter_result_files(files),
        ),
        partial(
            load_and_merge,
            "affidavits",
            SILVER_AFFIDAVITS,
            load_affidavit_files,
            select_files(files, "affidavits"),
        ),
    )
    update_gold(lake.warehouse, districts, union_all(cleaned_dfs))


def stream_files_to_gold(
    lake: Lakehouse, files: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update bronze, silver, gold and the standings as files land, bypassing the validation gate.

    Missing layers are first backfilled from previously loaded rows.
    """
    lake.adopt_loaded_rows(BRONZE_RESULTS, BRONZE_AFFIDAVITS)
    lake.promote(
        *(
            spec
            for spec in (SILVER_RESULTS, SILVER_AFFIDAVITS)
            if lake.warehouse.table(spec).is_blank()
        )
    )
    districts = key_districts_by_constituency(lake.census)
    if not lake.is_stored(PARTY_STANDINGS):
        update_gold(lake.warehouse, districts)
    return _start_query(
        lake.warehouse,
        "deliveries_to_gold",
        files,
        partial(carry_batch_to_gold, lake, districts),
        trigger_interval,
    )


def answer_batch(
    warehouse: Warehouse, model: PipelineModel, profiles: DataFrame
) -> None:
    """Append a response for each unprocessed request: its prediction or its validation errors."""
    table = warehouse.table(PREDICTION_RESPONSES)
    is_valid = F.col("valid")
    scored = with_predictions(
        model, filter_new_rows(validate_requests(profiles), table, ["profile_id"])
    )
    prediction_columns = {
        name: F.when(is_valid, F.col(name))
        for name in ("prediction", "win_probability")
    }
    table.append(
        scored.withColumns(
            {
                "status": F.when(is_valid, "scored").otherwise("rejected"),
                **prediction_columns,
            }
        )
    )


def serve_predictions(
    warehouse: Warehouse,
    profiles: DataFrame,
    model: PipelineModel,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each prediction request once with a preloaded model, ignoring duplicates however late they arrive."""
    return _start_query(
        warehouse,
        "answers",
        profiles,
        partial(answer_batch, warehouse, model),
        trigger_interval,
    )
