"""Tests for operators against brute-force references, covering skewed and null keys on the small- and large-data paths."""

import random
from collections import Counter
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import distributions, groups, joins, ranking, similarity
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import collect_at_most
from tests.support import make_df, to_records, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("uncoalesced")

SKEWED_ROWS = [
    ("hot" if n % 3 == 0 else None if n % 7 == 0 else f"k{n % 40}", n, n % 5 or None)
    for n in range(600)
]


@pytest.fixture
def skewed(spark):
    return make_df(spark, SKEWED_ROWS, key="string", id="bigint", value="int")


@pytest.fixture(params=["broadcast", "shuffled", "salted"])
def join_path(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    if request.param == "salted":
        monkeypatch.setattr(joins, "ROWS_PER_LANE", 5)
        monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 3)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("keep", "order"),
    [(groups.keep_first, -1), (groups.keep_first_by_column, -1), (groups.keep_last, 1)],
)
def test_deduplication_keeps_one_full_row_per_key(skewed, keep, order):
    expected = {row[0]: row for row in SKEWED_ROWS[::order]}
    assert Counter(to_sorted_tuples(keep(skewed, ["key"], "id"))) == Counter(
        expected.values()
    )


def test_group_totals_are_joined_to_each_row(skewed, join_path):
    totals_df = groups.with_group_totals(
        skewed, ["key"], {"first": F.min("id")}, ["id"], F.col("group_size") > 9
    )
    sizes = Counter(key for key, _, _ in SKEWED_ROWS)
    first_ids = {key: n for key, n, _ in reversed(SKEWED_ROWS)}
    expected = [
        (n, *((sizes[key], first_ids[key]) if sizes[key] > 9 else (None, None)))
        for key, n, _ in SKEWED_ROWS
    ]
    assert to_sorted_tuples(totals_df, "id", "group_size", "first") == expected


def test_skewed_join_returns_each_match_once(spark, skewed, join_path):
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("absent", 5)]
    joined_df = joins.join_skewed(
        skewed,
        make_df(spark, lookup_rows, key="string", detail="int"),
        ["key"],
        ["id"],
        "inner",
    )
    assert to_sorted_tuples(joined_df, "id", "detail") == [
        (n, d)
        for key, n, _ in SKEWED_ROWS
        for lookup_key, d in lookup_rows
        if key == lookup_key
    ]


def test_hot_key_is_salted_when_lookup_exceeds_broadcast_threshold(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 5)
    lookup_df = make_df(spark, [("hot", "x" * 1000)], key="string", detail="string")
    joined_df = joins.join_skewed(skewed, lookup_df, ["key"], ["id"], "inner")
    rows_per_partition = Counter(
        to_sorted_tuples(joined_df.select(F.spark_partition_id()))
    )
    assert len(rows_per_partition) == 8 and max(rows_per_partition.values()) < 200 / 3


@pytest.mark.parametrize("most_inlined", [0, 10])
def test_aliases_are_not_applied_transitively(spark, monkeypatch, most_inlined):
    monkeypatch.setattr(joins, "MAX_INLINED_ALIASES", most_inlined)
    aliases = joins.AliasLookup(
        make_df(
            spark,
            [("a", "b"), ("b", "c"), ('"\\', "é")],
            alias="string",
            party="string",
        )
    )
    df = make_df(
        spark, enumerate(["a", "b", "A", '"\\', None]), id="int", party="string"
    )
    assert to_sorted_tuples(aliases.standardize(df, "party")) == list(
        enumerate(["b", "c", "A", "é", None])
    )


def test_collect_at_most_raises_when_limit_is_exceeded(skewed):
    with pytest.raises(ValueError, match="more than 599 things"):
        collect_at_most(skewed, 599, "things")


def test_row_numbers_are_consecutive_across_partitions(skewed):
    global_df = ranking.number_rows(skewed, [F.desc("id")], "place")
    assert to_sorted_tuples(global_df, "id", "place") == [
        (n, 600 - n) for n in range(600)
    ]
    per_group_df = ranking.number_rows(skewed, ["id"], "place", within=["key"])
    expected = [
        (n, sum(other_key == key for other_key, _, _ in SKEWED_ROWS[: n + 1]))
        for key, n, _ in SKEWED_ROWS
    ]
    assert to_sorted_tuples(per_group_df, "id", "place") == expected


def test_running_totals_accumulate_across_partitions(skewed):
    totals_df = ranking.running_totals(
        skewed.filter("key IS NOT NULL"), "key", "id", "id"
    )
    hot_ids = list(range(0, 600, 3))
    expected = [
        (n, running_total, sum(hot_ids))
        for n, running_total in zip(hot_ids, accumulate(hot_ids), strict=True)
    ]
    assert (
        to_sorted_tuples(
            totals_df.filter("key = 'hot'"), "id", "running_id", "total_id"
        )
        == expected
    )


@pytest.fixture
def series():
    rng = np.random.default_rng(1)
    return {
        "spiked": np.concatenate([np.zeros(300), rng.lognormal(2, 1, 601)]),
        "narrow": 50 + rng.normal(0, 0.3, 400),
        "constant": np.full(6, 0.1),
    }


@pytest.fixture
def counts(spark, series):
    rows = [
        (name, value) for name, values in series.items() for value in [*values, None]
    ]
    series_cols = {
        name: F.when(F.col("name") == name, F.col("number"))
        for name in [*series, "without values"]
    }
    return distributions.value_counts(
        make_df(spark, rows, name="string", number="double"), series_cols
    )


def test_summary_statistics_match_numpy(series, counts):
    actual = {
        name: stats for name, *stats in to_sorted_tuples(distributions.describe(counts))
    }
    assert actual == {
        name: pytest.approx(
            [len(v), v.mean(), v.std(ddof=1), *np.quantile(v, [0, 0.25, 0.5, 0.75, 1])],
            rel=1e-12,
        )
        for name, v in series.items()
    }


def test_histograms_match_numpy(series, counts):
    actual = to_sorted_tuples(
        distributions.histogram(counts, 7), "series", "bin", "row_count"
    )
    shared_range = (0, max(values.max() for values in series.values()))
    for name, values in series.items():
        assert [n for series_name, _, n in actual if series_name == name] == list(
            np.histogram(values, 7, shared_range)[0]
        )
    constant_hist_df = distributions.histogram(counts.filter("series = 'constant'"), 2)
    assert to_sorted_tuples(constant_hist_df, "bin_start", "row_count") == [
        (-0.4, 0),
        (pytest.approx(0.1), 6),
    ]


def test_kernel_density_approximates_exact_gaussian_kde(series, counts):
    actual = to_sorted_tuples(
        distributions.kernel_density(counts, 200, on_one_axis=["spiked", "narrow"])
    )
    assert {name for name, *_ in actual} == {"spiked", "narrow"}
    grid = np.linspace(0, series["spiked"].max(), 200)
    for name in ("spiked", "narrow"):
        values = series[name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        expected = (
            np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(1)
            / bandwidth
            / np.sqrt(2 * np.pi)
        )
        x, density = np.array([row[2:] for row in actual if row[0] == name]).T
        assert x == pytest.approx(grid)
        assert density == pytest.approx(expected, abs=expected.max() / 1000)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 140)),
        (700, 701),
        (701, 700),
        (900, 900),
    ]
    expected = [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in [*range(101, 140), 500]),
        (701, 700),
    ]
    assert (
        to_sorted_tuples(
            connected_components(make_df(spark, edges, a="bigint", b="bigint"))
        )
        == expected
    )


@pytest.mark.parametrize("max_edits", [1, 2])
@pytest.mark.parametrize("signature_cost", [0.03, similarity.COMPARISONS_PER_SIGNATURE])
def test_similarity_join_matches_brute_force_with_coarse_or_fine_blocking(
    spark, monkeypatch, max_edits, signature_cost
):
    monkeypatch.setattr(similarity, "COMPARISONS_PER_SIGNATURE", signature_cost)
    rng = random.Random(max_edits)

    def generate_names() -> list[tuple[int, str]]:
        group_ids = [1] * 60 + [2] * 130 + [3] * 260
        return sorted(
            {
                (group, "".join(rng.choices("aaabर", k=rng.randint(0, 9))))
                for group in group_ids
            }
        )

    def get_expected_matches(pairs) -> list[tuple]:
        distances = (
            (g, a, b, edit_distance(a, b)) for (g, a), (h, b) in pairs if g == h
        )
        return sorted(pair for pair in distances if pair[3] <= max_edits)

    def run_similarity_join(*dfs) -> list[tuple]:
        rows = to_records(similarity.join_similar_names(*dfs, ["group"], max_edits))
        return [
            (row["group"], row["name"], row["similar"]["name"], row["distance"])
            for row in rows
        ]

    probes = generate_names()
    targets = generate_names()
    probe_df, target_df = (
        make_df(spark, names, group="int", name="string") for names in (probes, targets)
    )
    assert sorted(run_similarity_join(probe_df, target_df)) == get_expected_matches(
        product(probes, targets)
    )
    self_join_matches = [
        (group, *sorted(pair), distance)
        for group, *pair, distance in run_similarity_join(probe_df, None)
    ]
    assert sorted(self_join_matches) == get_expected_matches(combinations(probes, 2))
