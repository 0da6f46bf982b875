"""Tests for the quality and toxicity classifiers, including held-out evaluation and training data sampling."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import jobs, quality, toxicity
from tallyhouse.llm.samples import SampleLimits, sample_documents
from tests.llm.support import (
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import (
    make_df,
    read_input,
    to_records,
    get_sample_folder,
    to_sorted_tuples,
)

JOBS = [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)]
MODELS = [
    (quality.train_quality_model, quality.quality_score),
    (toxicity.train_toxicity_model, toxicity.toxicity_score),
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_held_out_accuracy_and_per_class_recall(spark, job, label, threshold):
    sample_dir = get_sample_folder("sf0.1")
    scores_df = job(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(scores_df)
    rows_by_id = {row["doc_id"]: row for row in to_records(scores_df)}
    assert len(rows_by_id) == len(read_input(sample_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert 0 <= row["score"] <= 1
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(doc_id),
            row["score"] >= threshold,
        )
    held_out_rows = [
        row for row in read_input(sample_dir, "labels") if is_held_out(row["doc_id"])
    ]
    y_true, y_pred = np.array(
        [(row[label], rows_by_id[row["doc_id"]]["predicted"]) for row in held_out_rows]
    ).T
    assert (y_true == y_pred).mean() > 0.97
    assert min(y_pred[y_true == 1].mean(), 1 - y_pred[y_true == 0].mean()) > 0.9


@pytest.mark.parametrize(("job", "label", "threshold"), JOBS)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, odd_texts, job, label, threshold
):
    labels = [
        {"doc_id": doc_id, label: 1}
        for doc_id in range(len(odd_texts))
        if is_held_out(doc_id)
    ]
    assert labels
    assert to_sorted_tuples(
        job(spark, write_corpus(tmp_path, odd_texts, labels)), "score"
    ) == [(0.5,)] * len(odd_texts)


@pytest.mark.parametrize(("train", "score"), MODELS)
def test_model_is_unaffected_by_dirty_rows_and_partitioning(
    spark, odd_texts, train, score
):
    docs = [(n, generate_text(n, 20) + " marker marker" * (n % 2)) for n in range(120)]
    labels = [(n, n % 2) for n in range(120)]
    baseline_model = train(
        make_documents_df(spark, docs),
        make_df(spark, labels, doc_id="bigint", label="int"),
    )
    dirty_df = make_documents_df(
        spark, [(None, "marker"), (200, None), (201, "x"), *docs[:9], *reversed(docs)]
    )
    dirty_labels = [
        (None, 0),
        (200, None),
        (201, 7),
        (999, 1),
        (1, 0),
        *labels,
        *labels,
    ]
    dirty_model = train(
        with_clashing_columns(dirty_df).repartition(5),
        make_df(spark, dirty_labels, doc_id="bigint", label="int"),
    )
    test_df = make_documents_df(
        spark,
        enumerate(
            [
                generate_text(300, 20),
                generate_text(301, 20) + " marker marker",
                *odd_texts,
            ]
        ),
    )
    _, scores, dirty_scores = zip(
        *to_sorted_tuples(
            test_df.select(
                "doc_id",
                score("text", baseline_model).alias("a"),
                score("text", dirty_model),
            )
        )
    )
    assert scores == dirty_scores
    assert scores[0] < 0.3 < 0.7 < scores[1]
    assert scores[2] == scores[3] and all(0 <= value <= 1 for value in scores)


@pytest.mark.parametrize(
    "toxic_when", [lambda a, b: a and b, lambda a, b: a != b], ids=["both", "just one"]
)
def test_factorization_machine_learns_pairwise_interactions(toxic_when):
    rng = random.Random(1)

    # "snarg" and "blivet" are made-up insults; "quorls" and "vindles" are made-up groups.
    def make_text(has_insult: bool, mentions_group: bool) -> bytes:
        terms = [rng.choice(["snarg", "blivet"])] * has_insult + [
            rng.choice(["quorls", "vindles"])
        ] * mentions_group
        return " ".join([generate_text(rng.getrandbits(30), 30), *terms]).encode()

    cases = list(product([False, True], repeat=2)) * 250
    labels = np.array([toxic_when(*case) for case in cases], int)
    examples = [toxicity.term_hashes(make_text(*case)) for case in cases]
    model = toxicity.fit_factorization_machine(
        examples, labels, toxicity.FactorizationMachineConfig()
    )
    assert (
        (model.probabilities([make_text(*case) for case in cases]) >= 0.5) == labels
    ).mean() > 0.99


def fit_toxicity_model(
    toxic_texts: list[str], clean_texts: list[str]
) -> toxicity.FactorizationMachine:
    examples = [
        toxicity.term_hashes(text.encode()) for text in toxic_texts + clean_texts
    ]
    labels = np.repeat([1, 0], [len(toxic_texts), len(clean_texts)])
    return toxicity.fit_factorization_machine(
        examples, labels, toxicity.FactorizationMachineConfig()
    )


def test_detects_insult_with_unseen_suffix_and_in_long_text():
    # "snärg" is a made-up insult.
    toxic_texts = [
        f"{generate_text(n)} snärg{suffix}"
        for n, suffix in enumerate(["s", "ed", "ing", "ly", "ful"] * 20)
    ]
    model = fit_toxicity_model(toxic_texts, [generate_text(n) for n in range(100, 400)])
    test_texts = [
        f"{generate_text(500)} SNÄRGWORTHY",
        f"{generate_text(501, 50_000)} snärgs",
        f"{generate_text(502)} snap",
        generate_text(501, 50_000),
    ]
    assert list(model.probabilities([text.encode() for text in test_texts]) >= 0.5) == [
        True,
        True,
        False,
        False,
    ]


def test_toxicity_depends_on_relative_term_frequency():
    toxic_texts = [generate_text(n, 100) + " quorls" * 3 for n in range(100)]
    clean_texts = [generate_text(n, 100) + " quorls" for n in range(100, 400)]
    test_texts = [
        generate_text(500, 100) + " quorls" * 4,
        generate_text(501, 100) + " quorls",
        generate_text(502, 5000) + " quorls" * 4,
    ]
    assert list(
        fit_toxicity_model(toxic_texts, clean_texts).probabilities(
            [text.encode() for text in test_texts]
        )
        >= 0.5
    ) == [True, False, False]


@pytest.mark.parametrize(
    ("text", "words", "others"),
    [
        ("", 0, 0),
        ("?! …", 0, 0),
        ("cat", 1, 0),
        ("cat, Cat", 1, 1),
        ("cats catsup", 2, 4),
        ("é" * 5000, 1, 5),
    ],
    ids=["empty", "marks", "short", "repeated", "shared stem", "long"],
)
def test_term_hashes_match_expected_counts(text, words, others):
    hashes = toxicity.term_hashes(text.encode())
    assert hashes.tolist() == sorted(set(hashes.tolist()))
    assert ((hashes >= 0).sum(), (hashes < 0).sum()) == (words, others)


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    terms = toxicity.term_hashes(b"a b c d")
    model = toxicity.FactorizationMachine(
        terms, -0.3, rng.normal(size=4), rng.normal(size=(3, 4))
    )
    margin = (
        model.bias
        + model.weights.sum()
        + np.triu(model.factors.T @ model.factors, 1).sum()
    )
    assert model.probabilities(["“D”, c; B a a! unseen".encode()]) == pytest.approx(
        [1 / (1 + np.exp(-margin))]
    )


def test_single_ftrl_update_matches_manual_calculation():
    settings = quality.FtrlSettings(alpha=2, beta=1, l1=0.1, l2=0.25, max_passes=1)
    weights = quality.fit_ftrl(
        [(np.array([3, 4]), np.array([1.0, 0.1]))], [1], settings
    )
    assert weights[3] == pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25))
    assert np.count_nonzero(weights) == 1


def test_sample_respects_row_and_byte_limits_without_truncating(spark):
    df = make_documents_df(
        spark,
        [(n, "x" * 10) for n in range(50)] + [(n, "y" * 1000) for n in range(50, 70)],
    )
    assert (
        to_sorted_tuples(
            sample_documents(df, SampleLimits(rows=7, text_bytes=999)), "text"
        )
        == [("x" * 10,)] * 7
    )
    assert (
        to_sorted_tuples(
            sample_documents(df, SampleLimits(rows=7, text_bytes=45)), "text"
        )
        == [("x" * 10,)] * 4
    )
