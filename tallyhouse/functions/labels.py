"""Categories and display labels derived from free text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of

# Education levels and the substrings that indicate them; the first matching level takes precedence.
EDUCATION_LEVELS = {
    "Post Graduate": (
        "post graduate",
        "post-graduate",
        "postgraduate",
        "pg",
        "m.a",
        "m.sc",
        "m.com",
        "mba",
        "m.b.a",
        "m.tech",
    ),
    "Doctorate": ("phd", "ph.d", "doctorate"),
    "Graduate": (
        "graduate",
        "b.a",
        "b.sc",
        "b.com",
        "b.tech",
        "b.e",
        "llb",
        "l.l.b",
        "b.ed",
    ),
    "12th Pass": ("12th pass", "intermediate", "higher secondary", "hsc", "10+2"),
    "10th Pass": ("10th pass", "matriculate", "sslc", "secondary", "high school"),
    "Below 10th": ("8th pass", "5th pass"),
    "Illiterate": ("illiterate", "not literate"),
}

# String representations of booleans in results exports.
TRUE_VALUES = ("yes", "Yes", "YES", "1", "True")
FALSE_VALUES = ("no", "No", "NO", "0", "False")

# The explorer's colour classes and the party name substrings that map to them.
PARTY_CLASSES = {"bjp": ("BJP",), "inc": ("INC", "CONGRESS"), "aap": ("AAP",)}


def _first_matching_label(
    text: Column, keywords_by_label: Mapping[str, Sequence[str]], default: str
) -> Column:
    matches = [
        F.when(any_of(map(text.contains, keywords)), label)
        for label, keywords in keywords_by_label.items()
    ]
    return F.coalesce(*matches, F.lit(default))


def education_level(declaration: Column) -> Column:
    return _first_matching_label(F.lower(declaration), EDUCATION_LEVELS, "Others")


def yes_or_no(word: Column) -> Column:
    return F.when(word.isin(*TRUE_VALUES), True).when(word.isin(*FALSE_VALUES), False)


def won(position: Column) -> Column:
    """Return 1 for first place, and 0 for any other position or null."""
    return F.when(position == 1, 1).otherwise(0)


def party_class(party: Column) -> Column:
    return _first_matching_label(F.upper(party), PARTY_CLASSES, "ind")


def initials(name: Column) -> Column:
    """Return the initials of the first two words, falling back to a single word's first two letters, then ``C``."""
    words = F.array_remove(F.split(name, " "), "")
    first, second = F.get(words, 0), F.get(words, 1)
    two_word_initials = F.concat(F.substring(first, 1, 1), F.substring(second, 1, 1))
    return F.upper(F.coalesce(two_word_initials, F.substring(first, 1, 2), F.lit("C")))
