"""Per-source cleaning rules for state, constituency, district and candidate names.

A clean name is normalised and title-cased. Title-casing costs more than the rest of a silver transform combined,
and most jobs only compare names without displaying them, so cleaning is split into two steps:

* ``with_name_keys`` maps each name to a cheap comparison key. Two names share a key if and only if their clean
  forms are equal. The key is the clean name itself, lowercased if it is all ASCII.
* ``with_display_names`` converts the keys to clean names. When applied after aggregations and joins, it is
  pruned from any query plan that doesn't use the names.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import built_once, evaluate_once, with_null_guard
from tallyhouse.functions.text import (
    SPACE,
    UNCASED_IN_ASCII,
    collapse_whitespace,
    is_ascii,
    replace_literal,
    title_case,
    trimmed,
)

# Crawl artifacts in candidate names: undecoded non-breaking spaces and a trailing election outcome.
NBSP_ENTITY = r"(?i)&nbsp;?"
OUTCOME_SUFFIX = rf"(?i:deposit lost|lost|winner){SPACE}*+\z"

# Fast path: most names are ASCII words separated by single spaces and need no normalisation.
_NORMALISED_PATTERN = r"\A[!-~]++(?: [!-~]++)*+\z"
_NO_CRAWL_ARTIFACTS_PATTERN = (
    r"\A[A-Za-z.]++(?: [A-Za-z.]++)*+\z(?i)(?<!lost)(?<!winner)"
)
# Matches keys where letters follow only letters or spaces, so ``initcap`` is enough to title-case them.
_SPACE_SEPARATED_PATTERN = r"\A[a-z ]*+(?:[!-@](?![a-z])[a-z ]*+)*+\z"


def _fold_case(tidied: Column) -> Column:
    """Return the key for a normalised name. Title-casing maps some non-ASCII letters to ASCII, e.g. ß to Ss."""
    title_cased = evaluate_once(
        title_case(tidied),
        lambda name: F.when(is_ascii(name), F.lower(name)).otherwise(name),
    )
    return F.when(is_ascii(tidied), F.lower(tidied)).otherwise(title_cased)


def _key(
    name: Column, tidied: Column, fast_path_pattern: str = _NORMALISED_PATTERN
) -> Column:
    return F.when(name.rlike(fast_path_pattern), F.lower(name)).otherwise(
        evaluate_once(tidied, _fold_case)
    )


def _replace_underscores(name: Column) -> Column:
    return replace_literal(name, "_", " ")


def _result_candidate_key(name: Column) -> Column:
    return _key(name, trimmed(name))


def _result_place_key(name: Column) -> Column:
    return _result_candidate_key(_replace_underscores(name))


def _census_place_key(name: Column) -> Column:
    return _key(
        _replace_underscores(name),
        collapse_whitespace(_replace_underscores(trimmed(name))),
    )


def _normalise_spaces(name: Column) -> Column:
    return F.trim(collapse_whitespace(_replace_underscores(name)))


def _affidavit_state_key(name: Column) -> Column:
    return _key(_replace_underscores(name), _normalise_spaces(name))


def _affidavit_constituency_key(name: Column) -> Column:
    """Build the constituency key, replacing ``and`` with ``&`` to match the spelling in the results."""
    return replace_literal(
        replace_literal(_affidavit_state_key(name), " and ", " & "), " And ", " & "
    )


def _affidavit_candidate_key(name: Column) -> Column:
    stripped = F.regexp_replace(
        F.regexp_replace(name, NBSP_ENTITY, " "), OUTCOME_SUFFIX, ""
    )
    return _key(name, _normalise_spaces(stripped), _NO_CRAWL_ARTIFACTS_PATTERN)


# Maps each source and name column to the function that builds a key from the raw name.
NAME_RULES: dict[str, dict[str, Callable[[Column], Column]]] = {
    "results": {
        "state_name": _result_place_key,
        "constituency_name": _result_place_key,
        "candidate_name": _result_candidate_key,
    },
    "affidavits": {
        "state_name": _affidavit_state_key,
        "constituency_name": _affidavit_constituency_key,
        "candidate_name": _affidavit_candidate_key,
    },
    "census": {"state_name": _census_place_key, "district_name": _census_place_key},
}


def _display_name(key: Column) -> Column:
    fast_path = F.when(key.rlike(_SPACE_SEPARATED_PATTERN), F.initcap(key))
    return fast_path.when(is_ascii(key), title_case(key, UNCASED_IN_ASCII)).otherwise(
        key
    )


@built_once
def _apply_name_rule(rule: Callable[[Column], Column], column: str) -> Column:
    return with_null_guard(column, rule(F.col(column)))


def with_name_keys(df: DataFrame, source: str) -> DataFrame:
    """Replace the raw values in a source's name columns with comparison keys."""
    return df.withColumns(
        {
            column: _apply_name_rule(rule, column)
            for column, rule in NAME_RULES[source].items()
        }
    )


def with_display_names(df: DataFrame) -> DataFrame:
    """Replace comparison keys with display names in all name columns present in ``df``."""
    name_columns = {column for rules in NAME_RULES.values() for column in rules} & set(
        df.columns
    )
    return df.withColumns(
        {column: _apply_name_rule(_display_name, column) for column in name_columns}
    )


def with_clean_names(df: DataFrame, source: str) -> DataFrame:
    """Clean raw names by applying ``with_name_keys`` followed by ``with_display_names``."""
    return with_display_names(with_name_keys(df, source))
