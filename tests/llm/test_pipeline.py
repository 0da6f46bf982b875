"""End-to-end pipeline tests on the sample corpus with injected test documents."""

import pytest

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import read_table
from tallyhouse.session import materialize_to_parquet
from tests.llm.support import make_documents_df, with_clashing_columns, write_corpus
from tests.support import read_input, get_sample_folder, to_sorted_tuples


def test_each_stage_filters_or_redacts_its_target_documents(spark, tmp_path):
    sample_dir = get_sample_folder("sf0.01")
    texts = [
        row["text"]
        for row in sorted(
            read_input(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    labels = read_input(sample_dir, "labels")
    clean_texts = [
        texts[row["doc_id"]] for row in labels if row["quality"] and not row["toxic"]
    ]
    clean_text, other_text = (
        "\n".join(text for text in part if "token" not in text)
        for part in (clean_texts[:5], clean_texts[5:10])
    )
    # The junk text, insults and credential are synthetic.
    injected_docs = {
        "clean": clean_text,
        "junk": "!! ".join(clean_text.upper().split()),
        "toxic": f"{other_text} idiot moron loser stupid",
        "copy": f"{clean_text} the",
        "secret": f'{other_text}\ntoken = "5be0c7a19d3f48e26b7a90c4d1f3e852"',
    }
    doc_ids = {name: doc_id for doc_id, name in enumerate(injected_docs, len(texts))}
    corpus_dir = write_corpus(tmp_path, [*texts, *injected_docs.values()], labels)

    docs_df, dropped_after_stage = read_table(spark, corpus_dir, "documents"), []
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, corpus_dir), stage_name)
        retained_docs = {
            doc_id: (text, n_chars)
            for doc_id, text, n_chars in to_sorted_tuples(docs_df)
        }
        dropped_after_stage.append(
            [name for name, doc_id in doc_ids.items() if doc_id not in retained_docs]
        )
    assert dropped_after_stage == [
        ["junk"],
        ["junk", "toxic"],
        ["junk", "toxic", "copy"],
        ["junk", "toxic", "copy"],
    ]
    redacted = f'{other_text}\ntoken = "<SECRET>"'
    assert (retained_docs[doc_ids["clean"]], retained_docs[doc_ids["secret"]]) == (
        (clean_text, len(clean_text)),
        (redacted, len(redacted)),
    )
    assert {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            corpus_pipeline.run(spark, corpus_dir), "doc_id"
        )
    } == retained_docs.keys()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, odd_texts, name, stage
):
    input_rows = [*enumerate(odd_texts), (None, odd_texts[-1]), (4, odd_texts[4])]
    input_df = with_clashing_columns(make_documents_df(spark, input_rows))
    result_df = stage(spark, input_df, get_sample_folder("sf0.001"))
    assert result_df.dtypes == input_df.dtypes
    assert (
        set()
        < set(to_sorted_tuples(result_df, "doc_id", "score"))
        <= {(doc_id, "clash") for doc_id, _ in input_rows}
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.toxicity_scores,
        jobs.quality_scores,
        jobs.packed_sequences,
        jobs.document_sketches,
        jobs.document_licenses,
        jobs.token_round_trips,
        jobs.secret_findings,
        jobs.simhash_groups,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, job):
    assert to_sorted_tuples(job(spark, empty_corpus)) == []
