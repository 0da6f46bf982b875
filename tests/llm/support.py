"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_SYLLABLES = "an el is or un ba de ki lo mu ra se ti vo wé zü".split()


def generate_text(seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "Ünïcödé İstanbul ΣΊΣΥΦΟΣ 漢字かな 😀😀 e\u0301 J\u030c\xa0no\u2003break\x1fend\x00nul\x85",
    "It's  they'll   WE'RE\n\n  spaced ... out!!! 12345 (a|b) <|endoftext|> <|ENDOFTEXT|> ",
    "a" * 5000,
    generate_text(1, 250_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, doc_id="bigint", text="string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    column_names = (
        "id n root lowest size draw label score predicted fingerprint component_id start length ids pieces found rules"
        " home visiting next_text host path rule verdict suffix identity vector copies width kept links"
    )
    return df.selectExpr(
        "*",
        *(
            f"'clash' AS {name}"
            for name in column_names.split()
            if name not in df.columns
        ),
    )


def write_corpus(
    corpus_dir: Path, texts: Iterable[str | None], labels: Iterable[dict] = ()
) -> str:
    """Write documents and labels to ``corpus_dir`` and return its path. Document IDs start at 0."""
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in enumerate(texts)
    ]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), corpus_dir / "documents.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), schema), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
