"""Build training sequences from raw documents: filter by quality and toxicity, deduplicate, redact secrets and pack.

Each stage consumes the previous stage's output and preserves its schema, including any columns besides doc_id and
text; the final stage returns the packed sequences instead. The classifiers are trained on the labelled documents in
``sf_dir``. Every stage treats null text as empty, reads text without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table, load_training_set
from tallyhouse.llm.jobs import (
    MAX_BIT_DISTANCE,
    MIN_QUALITY,
    MIN_TOXICITY,
    SHINGLE_WORDS,
    training_sequences,
)
from tallyhouse.llm.quality import quality_score, train_quality_model
from tallyhouse.llm.secret_scan import redact_secrets, train_secret_tagger
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.llm.toxicity import toxicity_score, train_toxicity_model
from tallyhouse.session import materialize_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scoring at least ``MIN_QUALITY``. Scores depend only on the text, so duplicates score the same."""
    model = train_quality_model(*load_training_set(spark, sf_dir, "quality"))
    return docs.filter(quality_score("text", model) >= MIN_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows scoring below ``MIN_TOXICITY``. Scores depend only on the text, so duplicates score the same."""
    model = train_toxicity_model(*load_training_set(spark, sf_dir, "toxic"))
    return docs.filter(toxicity_score("text", model) < MIN_TOXICITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Rows with a null ID are always kept."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` if present. Keeps all rows; null text stays null."""
    redacted = docs.withColumn(
        "text", redact_secrets("text", train_secret_tagger(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document, including duplicates, into token ID sequences with power-of-two lengths."""
    return training_sequences(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
