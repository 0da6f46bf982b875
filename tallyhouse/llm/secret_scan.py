"""Credential detection and redaction using three regexes, plus a conditional random field (CRF) for what they miss.

The tagger is trained once on a size-limited sample. Scanning is then a single pass over all texts, without a shuffle.
"""

import random
import re
from collections.abc import Iterator
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from tallyhouse.llm.samples import SampleLimits, sample_documents
from tallyhouse.llm.secret_examples import generate_text_with_secrets
from tallyhouse.llm.secret_tokens import Tokens

CRF_KIND = "crf"
# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (rb"(AKIA[A-Z0-9]+)", 18),
    "hex": (rb"([0-9a-f][0-9a-f]{15,})", 16),
}
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _SecretMatch(NamedTuple):
    """A detected secret, in byte offsets. For an assignment, ``start`` points to the key name before the secret."""

    kind: str
    start: int
    secret_start: int
    end: int


def _find_regex_matches(text: bytes) -> Iterator[_SecretMatch]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[match.lastindex]) >= min_length:
                yield _SecretMatch(kind, match.start(), *match.span(match.lastindex))


def _find_all_matches(texts: list[bytes], tagger: Crf) -> list[list[_SecretMatch]]:
    """Return each text's matches sorted by start. Ties follow the order of ``PATTERNS``, with CRF matches last."""
    matches_by_text = [list(_find_regex_matches(text)) for text in texts]
    tokens = Tokens(texts)
    if len(tokens.starts):
        tags = tagger.viterbi(tokens.features(), tokens.chains())
        starts = tokens.starts[tags == BEGIN]
        ends = tokens.ends[(tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE)]
        text_indices = np.searchsorted(tokens.text_starts, starts, side="right") - 1
        offsets = tokens.text_starts[text_indices]
        for text_index, start, end in np.column_stack(
            [text_indices, starts - offsets, ends - offsets]
        ).tolist():
            matches_by_text[text_index].append(
                _SecretMatch(CRF_KIND, start, start, end)
            )
    return [
        sorted(matches, key=lambda match: match.start) for matches in matches_by_text
    ]


def fit_tagger(
    source_texts: list[bytes], num_examples: int = 600, seed: int = 42
) -> Crf:
    """Fit on passages of ``source_texts`` with synthetic credentials inserted. Regex matches also count as secrets."""
    rng = random.Random(seed)
    word_lists = islice(
        cycle([source_text.split() for source_text in source_texts] or [[]]),
        num_examples,
    )
    texts, inserted_spans = zip(
        *(generate_text_with_secrets(words, rng) for words in word_lists)
    )
    tokens = Tokens(list(texts))
    is_secret = np.zeros(len(tokens.starts), bool)
    for offset, text, spans in zip(tokens.text_starts, texts, inserted_spans):
        regex_spans = [
            (match.secret_start, match.end) for match in _find_regex_matches(text)
        ]
        extra_spans = [
            (a, b)
            for a, b in regex_spans
            if not any(a < end and start < b for start, end in spans)
        ]
        for start, end in spans + extra_spans:
            is_secret[
                slice(*np.searchsorted(tokens.starts, [offset + start, offset + end]))
            ] = True
    is_continuation = np.append(
        False, is_secret[:-1] & (tokens.starts[1:] == tokens.ends[:-1])
    )
    tags = np.where(is_secret, np.where(is_continuation, INSIDE, BEGIN), OUTSIDE)
    return fit_crf(tokens.features(), tags, tokens.chains())


def train_secret_tagger(
    documents: DataFrame, bound: SampleLimits = SampleLimits(600, 8 * 2**20)
) -> Crf:
    """Train the tagger using a document sample, limited by ``bound``, as background text. The sample may be empty."""
    sample = sample_documents(documents, bound).select(
        "draw", F.col("text").cast("binary")
    )
    return fit_tagger(sample.toArrow().sort_by("draw")["text"].to_pylist())


def _to_code_point_spans(
    text: bytes, finds: list[_SecretMatch]
) -> list[tuple[str, int, int]]:
    if not finds:
        return []
    code_point_starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return [
        (
            match.kind,
            *np.searchsorted(code_point_starts, [match.start, match.end]).tolist(),
        )
        for match in finds
    ]


def detect_secret_spans(text: Column | str, tagger: Crf) -> Column:
    """Return the secrets in the full text as (kind, start, end), using zero-based, end-exclusive code point offsets.

    Spans of the same kind never overlap; spans of different kinds may. They are sorted by start, with ties in
    ``PATTERNS`` order and CRF matches last. Null and empty texts have no spans.
    """

    def scan_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            map(_to_code_point_spans, texts, _find_all_matches(texts, tagger)),
            _SPANS_ARROW_TYPE,
        )

    return map_texts(text, scan_batch, SPANS_TYPE)


def _redact_spans(
    text: bytes, finds: list[_SecretMatch], marker: bytes
) -> bytes | None:
    if not finds:
        return None
    segments, position = [], 0
    for match in sorted(finds, key=lambda match: match.secret_start):
        if match.secret_start > position or not segments:
            segments.append(text[position : match.secret_start])
        position = max(position, match.end)
    return marker.join([*segments, text[position:]])


def redact_secrets(text: Column | str, tagger: Crf, marker: str = "<SECRET>") -> Column:
    """Replace each secret with ``marker``, merging overlapping or adjacent spans.

    Assignments keep their key name, and null texts stay null.
    """

    def redact_batch(texts: list[bytes]) -> pa.Array:
        matches_by_text = _find_all_matches(texts, tagger)
        return pa.array(
            [
                _redact_spans(text, matches, marker.encode())
                for text, matches in zip(texts, matches_by_text)
            ],
            pa.binary(),
        )

    # Python returns only modified texts; the rest are null and fall back to the original column.
    return F.coalesce(map_texts(text, redact_batch, "binary").cast("string"), text)
