"""Apply Python functions to a text column in chunks of bounded size."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 5 * 2**20
MAX_CACHED_WORDS = 600_000


def iter_chunks(rows: pa.Array, sizes: pa.Array, chunk_size: int) -> Iterator[pa.Array]:
    """Yield slices of ``rows`` whose sizes sum to roughly ``chunk_size``, without splitting any row."""
    chunk_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // chunk_size
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (
        rows[start:stop]
        for start, stop in pairwise([0, *boundaries.tolist(), len(rows)])
    )


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    bulky: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to whole UTF-8 texts in chunks of roughly ``chunk_bytes``, treating nulls as empty strings.

    Each task has its own copy of ``func``. Set ``bulky`` to return large results to the JVM per chunk instead of
    per batch, at the cost of a dedicated Python worker for this column.

    Spark's default 64 MB batches are held in several copies outside the JVM heap, so ``BATCH_SETTING`` is set to
    ``BATCH_BYTES`` unless the session already configures it.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, None) or str(BATCH_BYTES))

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(batch, pc.binary_length(batch), chunk_bytes):
                yield func(texts.to_pylist())

    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map_chunks([batch])))

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it wherever its result is used.
    udf = F.arrow_udf(
        map_chunks if bulky else map_batch, return_type
    ).asNondeterministic()
    return udf(F.coalesce(text, F.lit("")).cast("binary"))


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow ``ListArray`` with one list per input array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"),
    )


class WordEncodingCache:
    """Encodes texts word by word, caching each distinct word's encoding. The cache is cleared once over capacity."""

    def __init__(
        self,
        encode_words: Callable[[list], pa.ListArray],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._encodings = to_list_array([], np.int32)
        self._numbers: defaultdict[Hashable, int] = defaultdict()

    def look_up(self, words: Sequence[Hashable]) -> pa.ListArray:
        """Return the token ids for each word."""
        indices = self._numbered([words])
        return self._encodings.take(indices.values)

    def encode(self, texts: Iterable[Sequence[Hashable]]) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        indices = self._numbered(texts)
        word_encodings = self._encodings.take(indices.values)
        return pa.ListArray.from_arrays(
            word_encodings.offsets.take(indices.offsets), word_encodings.values
        )

    def _numbered(self, texts: Iterable[Sequence[Hashable]]) -> pa.ListArray:
        """Return the cache indices of each text's words, encoding and caching any new words."""
        if len(self._numbers) > self._capacity:
            self._numbers.clear()
            self._encodings = to_list_array([], np.int32)
        # Assign the next available index on a cache miss.
        self._numbers.default_factory, get_index = (
            count(len(self._numbers)).__next__,
            self._numbers.__getitem__,
        )
        indices = to_list_array(
            [
                np.fromiter(map(get_index, words), np.int32, len(words))
                for words in texts
            ],
            np.int32,
        )
        if new_words := list(
            islice(reversed(self._numbers), len(self._numbers) - len(self._encodings))
        ):
            self._encodings = pa.concat_arrays(
                [self._encodings, self._encode_words(new_words[::-1])]
            )
        return indices
