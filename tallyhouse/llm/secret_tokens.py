"""Tokenization and feature extraction for the secret tagger.

A token is an alphanumeric run or a single symbol, so a key such as ``abc_123-xyz`` is one BEGIN token and four
INSIDE tokens. Each line is a separate CRF sequence. A token's features are independent of other texts in its batch.
"""

import string

import numpy as np

from tallyhouse.llm.crf import NUM_HASH_BUCKETS, PackedSequences

LOWER, UPPER, DIGIT, FOREIGN, SYMBOL, NOT_HEX = (1 << bit for bit in range(6))
WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)
SHAPE_OFFSETS = (-2, -1, 0, 1, 2)

_WORD_CHAR_MASK = LOWER | UPPER | DIGIT | FOREIGN
_LENGTH_BUCKETS = np.searchsorted(
    [2, 3, 4, 6, 8, 12, 16, 20, 28, 40, 64], np.arange(65), side="right"
)
_RATIO_THRESHOLDS = [0.01, 0.05, 0.15]
_PREFIX_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_byte_classes() -> bytes:
    byte_classes = np.full(256, SYMBOL, np.uint8)
    byte_classes[128:] = FOREIGN
    classes = {
        string.whitespace: 0,
        string.ascii_lowercase: LOWER,
        string.ascii_uppercase: UPPER,
        string.digits: DIGIT,
    }
    for characters, char_class in classes.items():
        byte_classes[list(characters.encode())] = char_class
    byte_classes[
        [
            ord(letter)
            for letter in string.ascii_letters
            if letter not in string.hexdigits
        ]
    ] |= NOT_HEX
    return byte_classes.tobytes()


_BYTE_CLASSES = _build_byte_classes()


def _encode_token_shape(
    char_classes: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Encode the character classes, length bucket and class transition rate (high in random strings) as one integer."""
    return char_classes + 64 * (
        _LENGTH_BUCKETS.take(lengths, mode="clip")
        + 16 * np.minimum(8 * transitions // lengths, 3)
    )


class Tokens:
    """A tokenized batch of texts. ``starts`` and ``ends`` are byte offsets of tokens, ``text_starts`` of texts."""

    def __init__(self, texts: list[bytes]):
        self._data = b"\n".join([b"", *texts, b" " * _PREFIX_BYTES])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._kinds = np.frombuffer(self._data.translate(_BYTE_CLASSES), np.uint8)
        is_non_space = self._kinds != 0
        word_classes = self._kinds & _WORD_CHAR_MASK
        is_continuation = (word_classes[1:] != 0) & (word_classes[:-1] != 0)
        self._changes = np.flatnonzero(
            is_continuation & (word_classes[1:] != word_classes[:-1])
        )
        self.starts = np.flatnonzero(is_non_space[1:] & ~is_continuation) + 1
        self.ends = np.flatnonzero(is_non_space[:-1] & ~is_continuation) + 1
        line_breaks = np.flatnonzero(np.frombuffer(self._data, np.uint8) == ord("\n"))
        self._line_borders = np.unique(np.searchsorted(self.starts, line_breaks))

    def chains(self) -> PackedSequences:
        return PackedSequences(np.diff(self._line_borders))

    def features(self) -> np.ndarray:
        """Return an index below ``NUM_HASH_BUCKETS`` for each feature template and token.

        The features cover token shapes, neighbouring words and the document type.
        """
        lengths = self.ends - self.starts
        char_classes = np.bitwise_or.reduceat(self._kinds, self.starts)
        transitions = np.bincount(
            np.searchsorted(self.ends, self._changes, side="right"),
            minlength=len(lengths),
        )
        follows_space = np.append(True, self.starts[1:] != self.ends[:-1])
        position_in_run = follows_space + 2 * np.append(follows_space[1:], True)
        run_starts = np.flatnonzero(follows_space)
        run_lengths = np.add.reduceat(lengths, run_starts)
        run_transitions = np.add.reduceat(transitions, run_starts)
        run_shapes = _encode_token_shape(
            np.bitwise_or.reduceat(char_classes, run_starts),
            run_lengths,
            run_transitions,
        )
        shapes = (
            4 * _encode_token_shape(char_classes, lengths, transitions)
            + position_in_run
        )
        word_hashes = self._words(lengths)
        return np.array(
            [
                *(self._shifted(word_hashes, offset) for offset in WORD_OFFSETS),
                *(self._shifted(shapes, offset) for offset in SHAPE_OFFSETS),
                4 * run_shapes[np.cumsum(follows_space) - 1] + position_in_run,
                char_classes,
                self._file_kinds(char_classes),
                position_in_run,
            ],
            np.int32,
        )

    def _words(self, lengths: np.ndarray) -> np.ndarray:
        """Hash the lowercased prefix of each token."""
        windows = np.ndarray(
            len(self._data) - _PREFIX_BYTES, ">u8", self._data.lower(), strides=1
        )
        excess_bits = 8 * np.maximum(_PREFIX_BYTES - lengths, 0).astype(np.uint64)
        return (windows[self.starts] >> excess_bits) * _HASH_MULTIPLIER >> np.uint64(
            65 - NUM_HASH_BUCKETS.bit_length()
        )

    def _shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` positions from each token, or 0 if that crosses a line boundary."""
        shifted = np.roll(values, -offset)
        for distance in range(min(-offset, 0), max(-offset, 0)):
            masked_indices = self._line_borders + distance
            shifted[
                masked_indices[(masked_indices >= 0) & (masked_indices < len(values))]
            ] = 0
        return shifted

    def _file_kinds(self, char_classes: np.ndarray) -> np.ndarray:
        """Bucket each text's ratios of symbol and digit tokens, which distinguish config files and code from prose."""
        boundaries = np.searchsorted(self.starts, self.text_starts)
        sizes = np.diff(boundaries)
        counts = (
            np.diff(np.searchsorted(np.flatnonzero(char_classes & flag), boundaries))
            for flag in (SYMBOL, DIGIT)
        )
        symbol_bins, digit_bins = (
            np.searchsorted(_RATIO_THRESHOLDS, count / np.maximum(sizes, 1))
            for count in counts
        )
        return np.repeat(symbol_bins * (len(_RATIO_THRESHOLDS) + 1) + digit_bins, sizes)
