"""Text and substring fingerprints based on polynomial prefix hashes.

These column functions operate on code points with 0-based offsets. Each row is processed independently and in full,
so there is no shuffle, and duplicate rows, extra columns and empty tables need no special handling. Null text is
treated as empty. Different substrings compare equal only if three 32-bit hashes all collide. This is safe against
accidental collisions, but not against adversarial input crafted for these public constants.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tripflow.llm.batches import (
    apply_arrow_udf,
    lengths_to_offsets,
    record,
    to_python_strings,
)
from tripflow.llm.words import code_points

# The three largest primes below 2**32, each paired with an arbitrary base larger than any code point.
MODULI = (4_294_967_291, 4_294_967_279, 4_294_967_231)
BASES = (1_618_033_989, 2_718_281_829, 3_141_592_653)

OVERLAP_SCHEMA = (
    "struct<fingerprint: string, prefix: long, suffix: long, likeness: double>"
)

_MODULI = np.array(MODULI, np.uint64)[:, None]
_POWERS = [np.ones((len(MODULI), 1), np.uint32)]


def _pow_bases(exponent: int) -> np.ndarray:
    return np.array(
        [pow(base, exponent, modulus) for base, modulus in zip(BASES, MODULI)],
        np.uint64,
    )[:, None]


def _powers(count: int) -> np.ndarray:
    """Return the first ``count`` powers of each base, doubling the cached table as needed."""
    while (cached := _POWERS[0]).shape[1] < count:
        _POWERS[0] = np.hstack(
            [cached, (cached * _pow_bases(cached.shape[1]) % _MODULI).astype(np.uint32)]
        )
    return _POWERS[0][:, :count]


class PrefixHashes:
    """Prefix sums of ``(code point + 1) * base**offset`` for a batch of texts. Arguments have one entry per text."""

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._origins = lengths_to_offsets(self.lengths)[:-1]
        codes = code_points("".join(texts)).astype(np.uint64) + 1
        self._powers = _powers(len(codes) + 1)
        self._unshift = _pow_bases(-len(codes))
        self._sums = np.zeros(self._powers.shape, np.uint64)
        for sums, powers, modulus in zip(self._sums, self._powers, MODULI):
            np.cumsum(codes * powers[:-1] % modulus, out=sums[1:])

    def spans(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent hashes of one substring per text, each in constant time."""
        offsets = self._origins + starts
        raw_hashes = (
            self._sums[:, offsets + lengths] - self._sums[:, offsets]
        ) % _MODULI
        return (
            raw_hashes
            * self._powers[:, -1 - offsets]
            % _MODULI
            * self._unshift
            % _MODULI
        )

    def fingerprints(self) -> list[str]:
        """Encode the length and hashes of each full text as 32 hexadecimal digits."""
        parts = np.vstack([self.lengths.view(np.uint64), self.spans(0, self.lengths)])
        return [row.tobytes().hex() for row in parts.T.astype(">u4")]

    def extensions(
        self,
        starts: np.ndarray | int,
        other: "PrefixHashes",
        other_starts: np.ndarray | int,
        backwards: bool = False,
    ) -> np.ndarray:
        """Binary search for each text pair's longest common extension, forwards or backwards from the given offsets."""
        high = (
            np.minimum(starts, other_starts)
            if backwards
            else np.minimum(self.lengths - starts, other.lengths - other_starts)
        )
        low = np.zeros_like(high)
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if backwards else 0
            equal = (
                self.spans(starts - shift, mid)
                == other.spans(other_starts - shift, mid)
            ).all(axis=0)
            low = np.where(equal, mid, low)
            high = np.where(equal, high, mid - 1)
        return low


def fingerprint(text: Column) -> Column:
    """Return a fingerprint string that is identical for equal texts."""
    return apply_arrow_udf(
        lambda texts: pa.array(PrefixHashes(to_python_strings(texts)).fingerprints()),
        "string",
        text,
    )


def compare_texts(text: Column, **others: Column) -> Column:
    """Return a struct with the text's ``fingerprint`` and one overlap field per keyword argument.

    Each overlap contains the other text's ``fingerprint``, the lengths of the longest common ``prefix`` and ``suffix``,
    and ``likeness``, the fraction of the longer text they cover. ``likeness`` is 1 if and only if the texts are equal.
    """
    names = list(others)

    def compare_batch(*columns: pa.Array) -> pa.Array:
        hashes = PrefixHashes(to_python_strings(columns[0]))
        overlaps = {
            name: _compute_overlap(hashes, PrefixHashes(to_python_strings(texts)))
            for name, texts in zip(names, columns[1:])
        }
        return record(fingerprint=hashes.fingerprints(), **overlaps)

    fields = ["fingerprint string", *[f"`{name}` {OVERLAP_SCHEMA}" for name in names]]
    return apply_arrow_udf(compare_batch, ", ".join(fields), text, *others.values())


def _compute_overlap(left: PrefixHashes, right: PrefixHashes) -> pa.Array:
    prefix = left.extensions(0, right, 0)
    suffix = left.extensions(left.lengths, right, right.lengths, backwards=True)
    shorter, longer = np.sort([left.lengths, right.lengths], axis=0)
    similarity = np.where(
        longer > 0, np.minimum(prefix + suffix, shorter) / np.maximum(longer, 1), 1.0
    )
    return record(
        fingerprint=right.fingerprints(),
        prefix=prefix,
        suffix=suffix,
        likeness=similarity,
    )


def common_extension(
    left: Column, left_start: Column, right: Column, right_start: Column
) -> Column:
    """Return the match length in code points from the given offsets, or null if an offset is null or out of range."""

    def compute_extensions(
        left_texts: pa.Array,
        left_starts: pa.Array,
        right_texts: pa.Array,
        right_starts: pa.Array,
    ) -> pa.Array:
        left_hashes = PrefixHashes(to_python_strings(left_texts))
        right_hashes = PrefixHashes(to_python_strings(right_texts))
        i, j = (
            starts.fill_null(-1).to_numpy() for starts in (left_starts, right_starts)
        )
        in_bounds = (
            (0 <= i)
            & (i <= left_hashes.lengths)
            & (0 <= j)
            & (j <= right_hashes.lengths)
        )
        return pa.array(
            left_hashes.extensions(i * in_bounds, right_hashes, j * in_bounds),
            mask=~in_bounds,
        )

    return apply_arrow_udf(
        compute_extensions,
        "long",
        left,
        left_start.cast("long"),
        right,
        right_start.cast("long"),
    )


def spans_equal(
    left: Column, left_start: Column, right: Column, right_start: Column, length: Column
) -> Column:
    """Return whether two substrings have the same code points, or null if a bound is null or out of range."""

    def compare_spans(
        left_texts: pa.Array, right_texts: pa.Array, *bounds: pa.Array
    ) -> pa.Array:
        left_hashes = PrefixHashes(to_python_strings(left_texts))
        right_hashes = PrefixHashes(to_python_strings(right_texts))
        i, j, n = (values.fill_null(-1).to_numpy() for values in bounds)
        in_bounds = (
            (np.minimum.reduce([i, j, n]) >= 0)
            & (n <= left_hashes.lengths - i)
            & (n <= right_hashes.lengths - j)
        )
        equal = left_hashes.spans(i * in_bounds, n * in_bounds) == right_hashes.spans(
            j * in_bounds, n * in_bounds
        )
        return pa.array(equal.all(axis=0), mask=~in_bounds)

    return apply_arrow_udf(
        compare_spans,
        "boolean",
        left,
        right,
        *[bound.cast("long") for bound in (left_start, right_start, length)],
    )
