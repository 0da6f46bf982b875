"""Tests for scalar column functions against Python reference implementations and expected values."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import labels, markup, names, numbers
from tests import plain_loads
from tests.support import make_df, to_records, to_sorted_tuples

# Tokens used to generate edge-case names.
NAME_PIECES = [
    *"aBz  __.'-&(7\t\n\xa0 éÉñßİıǆराम",
    "&nbsp;",
    "&NBSP",
    " and ",
    " AND ",
    "Lost",
    "deposit ",
    "WINNER",
]


def evaluate_rule(spark, rule, values, data_type="string") -> list:
    df = make_df(spark, enumerate(values), place="int", value=data_type)
    return [
        result
        for _, result in to_sorted_tuples(
            df.select("place", rule(F.col("value")).alias("result"))
        )
    ]


def generate_random_texts(tokens: list[str], count: int, max_tokens: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def clean_name(source: str, field: str, name: str) -> str:
    if source == "results":
        return (
            (name if field == "candidate_name" else name.replace("_", " "))
            .strip()
            .title()
        )
    if source == "census":
        return re.sub(r"\s+", " ", name.strip().replace("_", " ")).title()
    if field == "candidate_name":
        name = re.sub(
            r"(?i)(deposit lost|lost|winner)\s*\Z",
            "",
            re.sub("(?i)&nbsp;?", " ", name),
            count=1,
        )
    title_cased = " ".join(name.replace("_", " ").split()).title()
    return (
        title_cased.replace(" And ", " & ")
        if field == "constituency_name"
        else title_cased
    )


@pytest.mark.parametrize("source", names.NAME_RULES)
def test_cleaned_names_match_python_reference_and_map_one_to_one_to_keys(spark, source):
    fields = list(names.NAME_RULES[source])
    raw_names = [
        *generate_random_texts(NAME_PIECES, 4000, 6),
        "r.k. o'dev",
        "ßa",
        "SSA",
        "x. " * 20_000,
    ]
    df = make_df(spark, [(name,) for name in raw_names], raw="string").withColumns(
        dict.fromkeys(fields, F.col("raw"))
    )
    keyed_df = names.with_name_keys(df, source).withColumns(
        {f"{field}_key": F.col(field) for field in fields}
    )
    cleaned = to_records(names.with_display_names(keyed_df))
    for field in fields:
        assert [row[field] for row in cleaned] == [
            clean_name(source, field, row["raw"]) for row in cleaned
        ]
        assert len({row[f"{field}_key"] for row in cleaned}) == len(
            {row[field] for row in cleaned}
        )


@pytest.mark.parametrize("kind", ["int", "bigint", "double", "boolean"])
def test_parse_as_type_matches_python_reference(spark, kind):
    edge_cases = [
        "1,000",
        "1d",
        "inf",
        "NaN",
        "-",
        "१२",
        " TRUE",
        "False",
        "0x1F",
        "1e-999999999",
        "0e99999999999",
        None,
    ]
    edge_cases += [
        "0." + "9" * 30,
        "9." + "9" * 30 + "e-1",
        "92233720368547758.07e2",
        "0" * 40 + "7",
    ]
    edge_cases += [
        f"{sign * (2**bits + offset)}.9"
        for sign in (1, -1)
        for bits in (31, 63)
        for offset in (-1, 0, 1)
    ]
    values = generate_random_texts([*"0123456789009..+-eE \xa0"], 3000, 7) + edge_cases
    parsed = evaluate_rule(
        spark, lambda text: numbers.parse_as_type(text, kind), values
    )
    assert parsed == [plain_loads.cast_value(value, kind) for value in values]


def test_parses_amounts_as_integer_rupees(spark):
    cases = {
        "1.5 Crore": 15_000_000,
        "Rs 1,23,456 ~ 1 Lacs+": 123_456,
        "RS.\xa05": 5,
        "0.29 lakh": 29_000,
        "-12.9": -12,
        "2 cr+": 20_000_000,
        "Nil": None,
        "1e5": None,
        "999999999999 crores": None,
        None: None,
    }
    assert evaluate_rule(spark, numbers.rupees, cases) == list(cases.values())
    texts = generate_random_texts(
        [*"0159..,-+~ ", "Rs", "rs.", "CR", "Lac", "s", "crore"], 3000, 6
    )
    assert evaluate_rule(spark, numbers.rupees, texts) == list(
        map(plain_loads.money, texts)
    )


def test_rounded_ratio_matches_decimal_half_up_rounding(spark):
    pairs = [
        (num, denom)
        for num in range(-9, 60)
        for denom in (-800, 1, 3, 160, 800, 20_000)
    ]
    pairs += [(2**63 - 1, 1), (10**14, 2 * 10**18 + 1), (10**14, 2 * 10**18)]
    df = make_df(spark, [*pairs, (1, 0), (None, 1)], part="bigint", whole="bigint")
    actual = to_sorted_tuples(
        df.withColumn("rate", numbers.rounded_ratio(F.col("part"), F.col("whole")))
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = {
            (num, denom): float((Decimal(100 * num) / denom).quantize(Decimal("0.01")))
            for num, denom in pairs
        }
    assert {(num, denom): rate for num, denom, rate in actual} == expected | {
        (1, 0): None,
        (None, 1): None,
    }


def test_extracts_attributes_and_text_from_edge_case_html(spark):
    def extract_text(fragment):
        return markup.extract_texts(F.array(fragment))[0]

    href_cases = {
        "<A title='href=no >' data-href=no HREF = a&amp;b>": "a&b",
        '<a class="'
        + "x " * 50_000
        + '" '
        + "flag " * 50_000
        + 'href="it\'s">': "it's",
        "<a name=top>href=no": "",
    }
    assert evaluate_rule(
        spark,
        lambda anchor: extract_text(markup.extract_attribute(anchor, "href")),
        href_cases,
    ) == list(href_cases.values())
    text_cases = {
        "<td>&nbsp;A <b>1 < 2</b> &lt;i&gt;": "A1 < 2<i>",
        "<td>&am<b>p;": "&amp;",
        "<td> ": "",
    }
    assert evaluate_rule(spark, extract_text, text_cases) == list(text_cases.values())


@pytest.mark.parametrize(
    ("rule", "known"),
    [
        (
            labels.education_level,
            {
                "PhD, M.A": "Post Graduate",
                "upgraded": "Post Graduate",
                "10+2": "12th Pass",
            },
        ),
        (
            labels.education_level,
            {
                "Higher Secondary": "12th Pass",
                "mxa": "Others",
                "": "Others",
                None: "Others",
            },
        ),
        (
            labels.yes_or_no,
            {
                "YES": True,
                "1": True,
                "False": False,
                "true": None,
                " no": None,
                None: None,
            },
        ),
        (
            labels.party_class,
            {
                "inc-bjp": "bjp",
                "Congress (S)": "inc",
                "AAP": "aap",
                "X": "ind",
                None: "ind",
            },
        ),
        (
            labels.initials,
            {
                "ram lal dev": "RL",
                " élo": "ÉL",
                "x": "X",
                "𝒜b c": "𝒜C",
                "": "C",
                None: "C",
            },
        ),
    ],
)
def test_labels(spark, rule, known):
    assert evaluate_rule(spark, rule, known) == list(known.values())
