"""Unicode-aware trimming and title-casing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = " \t\n\v\f\r" + "".join(map(chr, _UNICODE_SPACES))
SPACE = r"\p{IsWhite_Space}"

UNCASED = r"[^a-zA-Z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# A much faster pattern that is sufficient for title-casing ASCII text.
UNCASED_IN_ASCII = r"[^a-zA-Z ]"


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"{SPACE}+", " ")


def replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def is_ascii(text: Column) -> Column:
    return F.length(text) == F.octet_length(text)


def title_case(text: Column, uncased_pattern: str = UNCASED) -> Column:
    """Capitalise each letter that doesn't follow a cased character: ``r.k. o'dev`` becomes ``R.K. O'Dev``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted after every
    uncased character and removed afterwards.
    """
    spaced = F.regexp_replace(text, uncased_pattern, "$0 ")
    return F.regexp_replace(F.initcap(spaced), f"({uncased_pattern}) ", "$1")
