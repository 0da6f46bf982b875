"""Size-limited document samples for model training. Scoring never uses sampling."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, materialize_with_size
from tallyhouse.session import materialize_to_parquet


@dataclass(frozen=True)
class SampleLimits:
    """Limits a sample to ``rows`` untruncated documents and ``text_bytes`` of text in total."""

    rows: int = 10_000
    text_bytes: int = 48 * 2**20


def _sample_ids_by_hash(ids: DataFrame, fraction: float) -> DataFrame:
    """Return the distinct rows whose id hash (``draw``) falls in the lowest ``fraction`` of the hash range."""
    max_hash = min(int(fraction * 2**64), 2**64 - 1) - 2**63
    return (
        ids.withColumn("draw", F.xxhash64("doc_id"))
        .filter(F.col("draw") <= max_hash)
        .distinct()
    )


def _select_sample_candidates(
    texts: DataFrame, ids: DataFrame, num_rows: int
) -> DataFrame:
    """Return the shortest text per id for the lowest-hashing ids, slightly oversampling ``num_rows`` if possible.

    The texts are scanned once, unless many ids are duplicated or have no text, which forces a retry with more ids.
    """
    total_ids = ids.count()
    target_size = num_rows + 4 * math.isqrt(num_rows) + 16
    while True:
        sampled_ids = broadcast_if_small(
            *materialize_with_size(
                _sample_ids_by_hash(ids, target_size / max(total_ids, 1))
            )
        )
        shortest = (
            texts.join(sampled_ids, "doc_id")
            .groupBy(sampled_ids.columns)
            .agg(F.min(F.struct("size", "text")).alias("own"))
        )
        candidates = materialize_to_parquet(
            shortest.select(*sampled_ids.columns, "own.*"), "sample"
        )
        if (
            target_size >= total_ids
            or (num_candidates := candidates.count()) >= num_rows
        ):
            return candidates
        target_size = 2 * target_size * num_rows // max(num_candidates, 1)


def sample_documents(
    documents: DataFrame, bound: SampleLimits, eligible_ids: DataFrame | None = None
) -> DataFrame:
    """Sample documents in order of their id hash (``draw``), up to the limits in ``bound``.

    The result has doc_id, text, draw and the columns of ``eligible_ids``, which must have one row per id. Rows with
    a null id are dropped, and duplicate ids keep the shortest text. The sample is deterministic regardless of
    partitioning or row order. Ids are sampled before any text is read, and only sampled documents are shuffled.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("size", F.octet_length("text")).filter(
        F.col("size") <= bound.text_bytes
    )
    ids = documents.select("doc_id") if eligible_ids is None else eligible_ids
    candidates = _select_sample_candidates(
        texts, ids.filter("doc_id IS NOT NULL"), bound.rows
    )
    top_candidates = (
        candidates.select("doc_id", "draw", "size")
        .orderBy("draw", "doc_id")
        .limit(bound.rows)
    )
    within_byte_limit = (
        F.sum("size").over(Window.orderBy("draw", "doc_id")) <= bound.text_bytes
    )
    selected_ids = (
        top_candidates.withColumn("fits", within_byte_limit)
        .filter("fits")
        .select("doc_id")
    )
    return candidates.join(F.broadcast(selected_ids), "doc_id", "left_semi").drop(
        "size"
    )


def collect_labelled_examples(
    documents: DataFrame, labels: DataFrame, features: Column, bound: SampleLimits
) -> pa.Table:
    """Collect ``label`` and ``features`` for a sample of documents, in a deterministic pseudorandom order.

    ``features`` is an expression over ``text``, and ``labels`` has doc_id and label. Labels other than 0 and 1 are
    ignored; a document with both is labelled 1.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    sample = sample_documents(
        documents,
        bound,
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")),
    )
    return (
        sample.select("draw", "label", features.alias("features"))
        .toArrow()
        .sort_by("draw")
    )
