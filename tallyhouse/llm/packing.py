"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", NeurIPS 2024).

Each document is split into pieces according to the binary representation of its token count. Every piece becomes a
sequence, and sequences of equal length form a bucket from which batches are sampled. No padding is needed, no
sequence crosses a document boundary, and there is no shuffle: each task writes directly to the bucket partitions.
"""

import re
from array import array
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tallyhouse.files import escape_glob
from tallyhouse.llm.batches import WordEncodingCache, map_texts
from tallyhouse.session import new_scratch_path

ID_BYTES = 4
# A sequence id stores a serial number in this many low bits and the bucket's exponent in the high bits.
SERIAL_BITS = 58
CHUNK_BYTES = 3 * 2**20

_PIECES_TYPE = "array<struct<start: bigint, length: bigint, ids: binary>>"
_PIECES_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "ids": pa.binary()})
)
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '!"#$%&()*+,-./:;=?@|'
_PRE_TOKEN_PATTERN = re.compile(f"[{_LETTERS}]+|[{re.escape(_PUNCTUATION)}]+")
_PUNCTUATION_AFTER_LETTER = rf"([{_LETTERS}])([{re.escape(_PUNCTUATION)}]+\s)"


def _serialize_ids(ids: np.ndarray | list[int]) -> bytes:
    return np.asarray(ids, f"<u{ID_BYTES}").tobytes()


def split_power_of_two_pieces(
    num_tokens: int, max_length: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, length) for each power-of-two piece of a document, longest first."""
    start = 0
    while start < num_tokens:
        length = min(max_length, 1 << ((num_tokens - start).bit_length() - 1))
        yield start, length
        start += length


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode each word. Letter or punctuation runs go directly to the tokenizer's model to skip offset tracking."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    tokenize = tokenizer.model.tokenize
    char_map = {
        ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(normalize(c))[0][0]
        for c in _LETTERS + _PUNCTUATION
    }
    ids, offsets = array("i"), array("i", [0])
    for word in words:
        if _PRE_TOKEN_PATTERN.fullmatch(word):
            ids.fromlist([token.id for token in tokenize(word.translate(char_map))])
        else:
            ids.fromlist(_encode_text(tokenizer, word))
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _encode_by_word(texts: list[str], cache: WordEncodingCache) -> list[np.ndarray]:
    words = pc.ascii_split_whitespace(
        pc.replace_substring_regex(pa.array(texts), _PUNCTUATION_AFTER_LETTER, r"\1 \2")
    )
    dict_encoded = words.values.dictionary_encode()
    ids_by_word = cache.look_up(
        dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    ).take(dict_encoded.indices)
    return np.split(
        ids_by_word.values.to_numpy(),
        ids_by_word.offsets.take(words.offsets).to_numpy()[1:-1],
    )


class _DocumentSplitter:
    """Tokenizes a task's texts and splits each one into power-of-two pieces."""

    def __init__(
        self, tokenizer: Tokenizer, eos_token_id: int, max_length: int, by_word: bool
    ):
        self._tokenizer = tokenizer
        self._ending = _serialize_ids([eos_token_id])
        self._max_length = max_length
        self._by_word = by_word

    @cached_property
    def _memo(self) -> WordEncodingCache:
        # Disable the BPE model's internal cache: it would never be hit, and its memory outlives the task.
        if isinstance(self._tokenizer.model, BPE):
            self._tokenizer.model._resize_cache(0)
        return WordEncodingCache(partial(_encode_words, self._tokenizer))

    def _cut(self, ids: bytes) -> list[tuple[int, int, bytes]]:
        pieces = split_power_of_two_pieces(len(ids) // ID_BYTES, self._max_length)
        return [
            (start, length, ids[start * ID_BYTES : (start + length) * ID_BYTES])
            for start, length in pieces
        ]

    def __call__(self, texts: list[bytes]) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in texts]
        if self._by_word:
            encoded = _encode_by_word(decoded, self._memo)
        else:
            encoded = (_encode_text(self._tokenizer, text) for text in decoded)
        return pa.array(
            [self._cut(_serialize_ids(ids) + self._ending) for ids in encoded],
            _PIECES_ARROW_TYPE,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = 4096,
    by_word: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Write the sequences as Parquet under ``<folder>/length=<n>`` and return them. ``folder`` must not exist yet.

    Each row has doc_id, start (the token offset within the document), length, doc_tokens, sequence_id and ids
    (little-endian unsigned 32-bit). Sequence ids are unique and increase with length, but are not consecutive.
    ``by_word`` encodes each distinct word once, which is several times faster. It is only valid for tokenizers that
    drop whitespace and encode each run of letters and each run of punctuation independently.

    Texts are never truncated and always get ``eos_token_id`` appended, so a null or empty text yields a sequence of
    length 1. Duplicate rows and rows with a null id are packed normally, other columns are ignored, and empty input
    yields no sequences.
    """
    if not 0 < max_length <= 2**30 or max_length.bit_count() != 1:
        raise ValueError(
            f"max_length must be a power of two up to 2**30, not {max_length}"
        )
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    splitter = _DocumentSplitter(tokenizer, eos_token_id, max_length, by_word)
    pieces_col = map_texts(
        "text", splitter, _PIECES_TYPE, bulky=True, chunk_bytes=CHUNK_BYTES
    )
    last_piece = F.element_at("pieces", -1)
    pieces = (
        documents.select("doc_id", pieces_col.alias("pieces"))
        .withColumn("doc_tokens", last_piece["start"] + last_piece["length"])
        .select("doc_id", "doc_tokens", F.inline("pieces"))
    )
    exponent = F.bit_count(F.col("length") - 1).cast("bigint")
    # Writing makes the serial numbers stable, because each task's files are committed atomically.
    sequences = pieces.withColumn(
        "sequence_id",
        F.shiftleft(exponent, SERIAL_BITS) + F.monotonically_increasing_id(),
    )
    folder = folder or new_scratch_path(spark, "sequences")
    sequences.write.partitionBy("length").parquet(folder)
    stored = spark.read.schema(sequences.schema).parquet(escape_glob(folder))
    return stored.select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "ids"
    )
