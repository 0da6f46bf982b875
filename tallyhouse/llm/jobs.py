"""Jobs that apply each corpus operator to a full table in the corpus directory, using production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe
from tallyhouse.llm.corpus import held_out, read_table, load_training_set
from tallyhouse.llm.embeddings import find_near_duplicate_vectors
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import quality_score, train_quality_model
from tallyhouse.llm.secret_scan import (
    PATTERNS,
    CRF_KIND,
    detect_secret_spans,
    train_secret_tagger,
)
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.sketches import sketch
from tallyhouse.llm.toxicity import toxicity_score, train_toxicity_model
from tallyhouse.llm.url_filter import ALLOW, BLOCK, classify_urls
from tallyhouse.operators.frames import create_local_df

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.5
MIN_COSINE = 0.98
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SEQUENCE_LENGTH, END_OF_DOCUMENT = 4096, 2
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(
            f"Name the folder of {name} as tokenizer_dir or in the variable TOKENIZER_DIR"
        )
    return str(Path(base_dir) / name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by matching the rules against its URL and URL aliases."""
    rules = create_local_df(
        spark, URL_RULES, {"host": "string", "path": "string", "verdict": "string"}
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules).drop("url")


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the held-out labels."""
    documents, labels = load_training_set(spark, data_dir, "toxic")
    return _predict_labels(
        documents,
        toxicity_score("text", train_toxicity_model(documents, labels)),
        MIN_TOXICITY,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, using a model trained without the held-out labels."""
    documents, labels = load_training_set(spark, data_dir, "quality")
    return _predict_labels(
        documents,
        quality_score("text", train_quality_model(documents, labels)),
        MIN_QUALITY,
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None, folder: str | None = None
) -> DataFrame:
    """Pack documents into ``folder`` and return each chunk with its token ids, their checksum and its offset."""
    tokenizer_path = _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(
        documents,
        tokenizer_path,
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
        by_word=True,
        folder=folder,
    )
    # Each chunk fills an entire sequence, so its offset is always 0.
    offset = F.lit(0).cast("bigint").alias("offset")
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write all documents to a new directory as sequences with power-of-two lengths and return their metadata."""
    return training_sequences(
        read_table(spark, data_dir, "documents"), tokenizer_dir, folder
    ).drop("ids")


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sketch of each document for estimating its overlap with other texts."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", sketch("text").alias("sketch")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences, most restrictive category and sentence ids."""
    findings = scan_licenses(read_table(spark, data_dir, "documents"))
    return findings.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    vocabulary = bpe.read_vocabulary(
        _resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label by cosine similarity and flag one per cluster to keep."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts by kind and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id",
        detect_secret_spans("text", train_secret_tagger(documents)).alias("found"),
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        F.size(filter_spans(CRF_KIND)).cast("bigint").alias(f"n_{CRF_KIND}"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
