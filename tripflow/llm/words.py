"""Vectorized word tokenization and hashing that avoids allocating a Python string per word."""

import sys
from collections.abc import Callable, Sequence

import numpy as np

from tripflow.llm.batches import lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB

_CHARACTER_TABLES: dict[str, np.ndarray] = {}


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_1
    values ^= values >> 27
    values *= MIX_2
    values ^= values >> 31
    return values


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def is_not_space(characters: np.ndarray) -> np.ndarray:
    """Return a mask of non-whitespace characters, for splitting words on whitespace."""
    return ~np.strings.isspace(characters)


def is_alphanumeric(characters: np.ndarray) -> np.ndarray:
    """Return a mask of alphanumeric characters, for treating runs of letters and digits as words."""
    return np.strings.isalnum(characters)


def _character_table(is_word_char: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    if is_word_char.__name__ not in _CHARACTER_TABLES:
        _CHARACTER_TABLES[is_word_char.__name__] = is_word_char(
            np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        )
    return _CHARACTER_TABLES[is_word_char.__name__]


class TokenizedTexts:
    """A batch of texts split into lowercase words. Text ``i`` spans word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(
        self, texts: Sequence[str], is_word_char: Callable[[np.ndarray], np.ndarray]
    ):
        lowercased = [text.lower() + " " for text in texts]
        codes = code_points("".join(lowercased))
        boundaries = np.flatnonzero(
            np.diff(_character_table(is_word_char)[codes], prepend=False)
        )
        self._starts = boundaries[0::2]
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) for text in lowercased])
        )
        powers = np.cumprod(np.full(len(codes), MIX_2, np.uint64))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + 1) * powers, out=self._sums[1:])
        self._to_origin = powers[::-1][self._starts] * pow(MIX_2, -len(codes), 1 << 64)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a position-independent 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return mix64(
            (self._sums[self._starts + lengths] - self._sums[self._starts])
            * self._to_origin
        )
