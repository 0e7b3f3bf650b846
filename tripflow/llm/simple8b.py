"""Simple-8b integer compression (Anh and Moffat, 2010): bit-pack values into 64-bit words with a 4-bit selector."""

from typing import NamedTuple

import numpy as np

from tripflow.llm.batches import lengths_to_offsets

# Values per word and bits per value, indexed by selector. Selectors 0 and 1 encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

PAYLOAD_BITS = 60
# Sentinel for a value that does not fit in 60 bits, such as the negative label of a masked token.
ESCAPE = 2**PAYLOAD_BITS - 1
BLOCK_VALUES = 1024


class PackedValues(NamedTuple):
    """Encoded values. Row ``b`` of ``offsets`` holds the value, word and escape offsets of block ``b``.

    The final row holds the totals. Words never span block boundaries, so any range of blocks decodes independently.
    """

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def encode(values: np.ndarray, block_size: int = BLOCK_VALUES) -> PackedValues:
    """Encode signed integers of up to 64 bits, greedily packing as many values as possible into each word."""
    values = values.astype(np.int64)
    escape_idx = np.flatnonzero(values.view(np.uint64) >= ESCAPE)
    escapes = values[escape_idx]
    values[escape_idx] = ESCAPE
    boundaries = np.append(np.arange(0, len(values), block_size), len(values))
    selectors = _best_selectors(values, boundaries)

    # Each word's start position depends on the previous word, so vectorize across blocks.
    is_word_start = np.zeros(len(values), bool)
    positions, ends = boundaries[:-1], boundaries[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions, ends = positions[positions < ends], ends[positions < ends]
    starts = np.flatnonzero(is_word_start)

    selectors = selectors[starts]
    words = selectors.astype("<u8") << PAYLOAD_BITS
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        word_idx = np.flatnonzero(selectors == selector)
        slots = np.arange(COUNTS[selector])[:, None]
        words[word_idx] |= (
            (values[starts[word_idx] + slots] << slots * WIDTHS[selector])
            .sum(axis=0)
            .view(np.uint64)
        )
    offsets = np.column_stack(
        [
            boundaries,
            np.searchsorted(starts, boundaries),
            np.searchsorted(escape_idx, boundaries),
        ]
    )
    return PackedValues(words, escapes, offsets)


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode complete blocks, unpacking all words with the same selector in one vectorized step."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(starts[-1], np.int64)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        word_idx = np.flatnonzero(selectors == selector)
        slots = np.arange(COUNTS[selector])[:, None]
        width = WIDTHS[selector]
        values[starts[word_idx] + slots] = (
            words[word_idx].view("<i8") >> slots * width
        ) & (2**width - 1)
    values[values == ESCAPE] = escapes
    return values


def _best_selectors(values: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the densest selector for a word starting at each position. If a count fits, all smaller counts fit."""
    bit_widths = np.frexp(values)[1].astype(np.uint8)
    # The sentinel width 255 never fits, so a word cannot extend into the next block or past the end of the input.
    padded_widths = np.append(bit_widths, np.full(COUNTS[0], 255, np.uint8))
    padded_widths[boundaries] = 255
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for selector in range(len(COUNTS) - 2, -1, -1):
        for offset in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                bit_widths, padded_widths[offset : offset + len(values)], out=bit_widths
            )
        fits = bit_widths <= int(WIDTHS[selector])
        if not fits.any():
            break
        selectors -= fits
    return selectors
