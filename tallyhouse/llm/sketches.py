"""Document fingerprints as threshold-scaled sketches (Broder, SEQUENCES 1997; Irber et al., "FracMinHash", 2022).

A sketch holds every shingle hash below a fixed fraction of the hash range, so its size grows with the text. Because
all texts sample the same shingles, containment (e.g. of a paragraph in a book) can be estimated from sketches alone,
and the sketch of several texts is the union of their sketches. Each sketch also stores the minimum hash, so texts
too short to have a hash below the threshold can still be compared.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array, map_texts
from tallyhouse.llm.shingles import shingle_hashes
from tallyhouse.operators.joins import join_skewed

SCALE, SHINGLE_WORDS = 8, 5


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the FracMinHash sketch of the full text as a struct of ``hashes`` and ``least``.

    ``hashes`` holds the distinct 63-bit hashes in the lowest ``1 / scale`` of the range, in ascending order, and
    ``least`` is the minimum hash. Null, empty and blank texts have no hashes and a null ``least``. Sketches are only
    comparable if they were built with the same parameters.
    """
    if scale < 1:
        raise ValueError(f"The scale must be 1 or more, not {scale}")
    max_hash = (2**63 - 1) // scale

    def sketch_batch(texts: list[bytes]) -> pa.Array:
        hashes_by_text = [
            shingle_hashes(text, shingle_words) >> np.uint64(1) for text in texts
        ]
        sampled_hashes = to_list_array(
            [np.unique(hashes[hashes <= max_hash]) for hashes in hashes_by_text],
            np.int64,
        )
        min_hashes = pa.array(
            [int(hashes.min()) if len(hashes) else None for hashes in hashes_by_text],
            pa.int64(),
        )
        return pa.StructArray.from_arrays(
            [sampled_hashes, min_hashes], ["hashes", "least"]
        )

    return map_texts(text, sketch_batch, "struct<hashes: array<bigint>, least: bigint>")


def merge(one: Column, other: Column) -> Column:
    """Return the union of two sketches."""
    hashes = F.sort_array(F.array_union(one["hashes"], other["hashes"]))
    return F.struct(
        hashes.alias("hashes"), F.least(one["least"], other["least"]).alias("least")
    )


def _count_shared_hashes(one: Column, other: Column) -> Column:
    return F.size(F.array_intersect(one["hashes"], other["hashes"]))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of shingles in ``part`` that occur in ``whole``. Return null if ``part`` has no hashes."""
    return F.try_divide(_count_shared_hashes(part, whole), F.size(part["hashes"]))


def resemblance(one: Column, other: Column) -> Column:
    """Estimate the Jaccard similarity. If neither sketch has hashes, return 1 if their minimum hashes match, else 0."""
    union_size = F.size(F.array_union(one["hashes"], other["hashes"]))
    same_min_hash = one["least"].eqNullSafe(other["least"])
    return F.coalesce(
        F.try_divide(_count_shared_hashes(one, other), union_size),
        same_min_hash.cast("double"),
    )


def serialize_sketch(sketch_col: Column) -> Column:
    """Format the hashes as comma-separated decimals, falling back to the minimum hash if there are none."""
    min_hash = F.coalesce(sketch_col["least"].cast("string"), F.lit(""))
    return F.when(F.size(sketch_col["hashes"]) == 0, min_hash).otherwise(
        F.array_join(sketch_col["hashes"], ",")
    )


def compare_texts(
    df: DataFrame, text_col: str, other_cols: Sequence[str], scale: int = SCALE
) -> DataFrame:
    """Replace the given text columns with their sketches and compare ``text_col`` with each of ``other_cols``.

    Adds ``near_<other>`` (Jaccard similarity) and ``share_in_<other>`` (containment of ``text_col`` in the other
    column), overwriting existing columns with those names. Null texts are treated as empty. Every input row,
    including duplicates, yields one output row, and there is no shuffle.
    """
    metrics = {"near": resemblance, "share_in": containment}
    sketches = df.withColumns(
        {name: sketch(name, scale) for name in (text_col, *other_cols)}
    )
    return sketches.withColumns(
        {
            f"{name}_{other}": metric(F.col(text_col), F.col(other))
            for name, metric in metrics.items()
            for other in other_cols
        }
    )


def containment_in_merged(queries: DataFrame, references: DataFrame) -> DataFrame:
    """For (doc_id, sketch) rows, estimate ``share``: the fraction of each id's shingles found in ``references``.

    The merged reference sketch is a table of distinct hashes, so it can be any size. Hot keys from frequently quoted
    passages are salted. Query rows with the same id, including null, are also merged. ``share`` is null for an id
    with no hashes.
    """
    reference_hashes = references.select(
        F.explode("sketch.hashes").alias("hash"), F.lit(True).alias("found")
    ).distinct()
    query_hashes = queries.select(
        "doc_id", F.explode_outer("sketch.hashes").alias("hash")
    ).distinct()
    joined = join_skewed(query_hashes, reference_hashes, ["hash"], spread_by=["doc_id"])
    return joined.groupBy("doc_id").agg(
        F.try_divide(F.count("found"), F.count("hash")).alias("share")
    )
