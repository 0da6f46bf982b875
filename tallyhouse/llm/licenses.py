"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010), using only DataFrame operations.

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to the id of a known
licence sentence, then ordered rules are matched against the id sequence. All operations are row-local, so no shuffle
is needed.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# A sentence ends at a full stop, colon or blank line, or before an SPDX tag. It may span multiple comment lines.
_SENTENCE_END = r"[.:\n](?:(?<!\n|\bv\.|\binc\.|identifier:)\s|(?<=\n)[ \t\r#*/;%-]*+(?:\n|(?=spdx-)))"
_SPDX_TAG = "spdx-license-identifier:"
# Matches a licence after the tag or previous operator in an SPDX expression, plus the operator that follows it.
_SPDX_OPERAND = rf"((?:{_SPDX_TAG}|\G(?!\A))[ \t(]*+[\w.+-]++(?: with [\w.+-]++)?)[ )]++(?:and|or)(?=[ (])"


def _has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, keywords))


def _split_spdx_expressions(text: Column) -> Column:
    """Split an SPDX expression such as ``mit and (isc or gpl-3.0)`` into one tagged sentence per licence."""
    return F.when(
        text.contains(_SPDX_TAG),
        F.regexp_replace(text, _SPDX_OPERAND, f"$1\n{_SPDX_TAG}"),
    ).otherwise(text)


def _normalise_sentence(sentence: Column) -> Column:
    replaced = F.replace(
        F.replace(sentence, F.lit("licenc"), F.lit("licens")),
        F.lit("©"),
        F.lit(" copyright "),
    )
    return F.regexp_replace(
        F.concat(F.lit(" "), replaced, F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )


def _match_sentence_id(
    normalised: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    matches = (
        F.when(normalised.rlike(f" (?:{pattern}) "), name)
        for name, pattern in sentence_patterns.items()
    )
    return F.coalesce(*matches, F.lit(UNKNOWN))


def _build_rule_pattern(rule: LicenseRule) -> str:
    terms = (
        (re.escape(term.removesuffix("?")), term.endswith("?"))
        for term in rule.sentences.split()
    )
    return "".join(f"(?:<{name}>){'?' * optional}" for name, optional in terms)


def _find_matching_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the indices of the matching rules, in order of appearance in the text."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for index, rule in enumerate(rules):
        sequence = F.regexp_replace(sequence, _build_rule_pattern(rule), f"[{index}]")
    return F.regexp_extract_all(sequence, F.lit(r"\[(\d+)\]"), 1).cast("array<int>")


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Detect licences in (doc_id, text) rows and return (doc_id, licenses, category, sentence_ids).

    ``licenses`` lists distinct licences in order of appearance; ``category`` is the most restrictive category, or null.
    Every licence in an SPDX expression is included, even ``OR`` alternatives.
    ``sentence_ids`` records the evidence. A sentence that has a keyword but matches no pattern is reported as
    ``unknown`` and breaks a rule match, so a modified licence isn't misidentified as the original.

    Texts are never truncated; null and empty texts produce empty arrays. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    text = F.col("text")
    lowercased = documents.select(
        "doc_id", F.lower(F.coalesce(text, F.lit(""))).alias("text")
    )
    sentences = F.split(
        F.when(_has_keyword(text, keywords), _split_spdx_expressions(text)).otherwise(
            ""
        ),
        _SENTENCE_END,
    )
    candidates = F.transform(
        F.filter(sentences, lambda s: _has_keyword(s, keywords)), _normalise_sentence
    )
    sentence_ids = F.transform(
        candidates, lambda s: _match_sentence_id(s, sentence_patterns)
    )
    identified = lowercased.select("doc_id", sentence_ids.alias("sentence_ids"))
    matched = identified.withColumn(
        "rules", _find_matching_rules(F.col("sentence_ids"), rules)
    )

    license_ids = F.lit([rule.license for rule in rules])
    category_ranks = F.lit([CATEGORIES.index(rule.category) for rule in rules])
    max_category_rank = F.array_max(
        F.transform("rules", lambda index: category_ranks[index])
    )
    return matched.select(
        "doc_id",
        F.array_distinct(F.transform("rules", lambda index: license_ids[index])).alias(
            "licenses"
        ),
        F.get(F.lit(list(CATEGORIES)), max_category_rank).alias("category"),
        "sentence_ids",
    )
