"""Extract elements, attributes and text from flat HTML lists and tables, ignoring tag case and attribute quoting.

Parsing and trimming run in the JVM. Spark has no built-in function to decode HTML entities, so only the text
segments that contain an ampersand are sent to a Python UDF.
"""

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import replace_literal, trimmed

_QUOTED_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')"""
_TAG_END = rf"(?:[^>=]++|{_QUOTED_VALUE}|=)*+>"
_ANY_TAG = rf"<[a-zA-Z/!?]{_TAG_END}"
_HIDDEN_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
_ATTRIBUTE_VALUE = r"""\s*=\s*["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""


def strip_hidden_markup(markup: Column | str) -> Column:
    """Replace each comment, script and style element with an empty tag."""
    return F.regexp_replace(markup, _HIDDEN_MARKUP, "<!>")


def extract_elements(markup: Column | str, tag: str) -> Column:
    """Extract all ``tag`` elements, each from its start tag up to its end tag or the next ``tag`` element."""
    tag_pattern = rf"{tag}(?=[\s/>])"
    return F.regexp_extract_all(
        markup,
        F.lit(rf"(?i)<{tag_pattern}{_TAG_END}(?:[^<]++|<(?!/?{tag_pattern}))*+"),
        0,
    )


def extract_attribute(element: Column, name: str) -> Column:
    """Extract an attribute value from the start tag as a fragment for ``extract_texts``; empty if missing."""
    prefix_pattern = (
        rf"""(?i)\A<\w++(?:{_QUOTED_VALUE}|(?!(?<=[\s"'/]){name}\s*=)[^>])*+{name}"""
    )
    return replace_literal(
        F.regexp_extract(element, prefix_pattern + _ATTRIBUTE_VALUE, 1), "<", "&lt;"
    )


def _decode_entities(segments: Column) -> Column:
    """Decode HTML entities in an ``array<array<string>>`` column."""

    # Define the UDF locally so it is pickled by value and executors don't need the package installed.
    @F.arrow_udf("array<array<string>>")
    def unescape(batch: pa.Array) -> pa.Array:
        distinct = batch.values.values.dictionary_encode()
        decoded = pa.array(
            map(html.unescape, distinct.dictionary.to_pylist()), pa.string()
        ).take(distinct.indices)
        return pa.ListArray.from_arrays(
            batch.offsets, pa.ListArray.from_arrays(batch.values.offsets, decoded)
        )

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every filter on its result.
    return unescape.asNondeterministic()(segments)


def extract_texts(fragments: Column | str) -> Column:
    """Extract the text of each HTML fragment in an array: decode, trim and concatenate the segments between tags."""

    def extract_entity_segments(fragment: Column) -> Column:
        segments = F.transform(
            F.split(fragment, _ANY_TAG),
            lambda segment: F.when(segment.contains("&"), segment),
        )
        return F.when(fragment.contains("&"), segments).otherwise(F.array())

    def merge_segments(fragment: Column, decoded: Column) -> Column:
        segments = F.zip_with(
            decoded,
            F.split(fragment, _ANY_TAG),
            lambda text, raw: trimmed(F.coalesce(text, raw)),
        )
        return F.array_join(segments, "")

    return F.zip_with(
        fragments,
        _decode_entities(F.transform(fragments, extract_entity_segments)),
        merge_segments,
    )
