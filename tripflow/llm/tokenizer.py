"""Encode text as token IDs using a ``tokenizers`` definition file.

IDs are stored in a binary column of little-endian 32-bit integers, which Spark copies and checksums as raw bytes.
"""

import os
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripflow.llm.batches import (
    lengths_to_offsets,
    cache_per_worker,
    iter_slices,
    to_binary,
)

EncodeFunction = Callable[[pa.Array], pa.Array]

TOKEN_DTYPE = np.dtype("<i4")
# Each slice scans the entire word cache, so tokenization uses larger slices than other operations.
TOKENIZE_SLICE_BYTES = 1 << 22
WORD_CACHE_BYTES = 24 << 20
ENCODE_SLICE_BYTES = 1 << 15

TRAILING_PUNCTUATION = ".,;:!?"
# Latin-1 letters remain letters after normalization. Others, such as dotted capital I, may end in a combining mark.
PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Covers cases where per-word and full-text encoding could differ: whitespace, case, punctuation and combining marks.
PROBE_TEXT = " One  TWO,\tthree's\n\n4 5.\r\n(six)! Seven?! \N{COMBINING ACUTE ACCENT}e\x0b\x0c七. "


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary file on the submitting machine. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encode_each(
    texts: pa.Array, encode: Callable[[list[str]], Iterable[list[int]]]
) -> pa.Array:
    """Apply ``encode`` to the texts and pack the resulting token ID lists into a binary column."""
    encoded_chunks = [pa.array([], pa.binary())]
    for (chunk,) in iter_slices([texts], ENCODE_SLICE_BYTES):
        ids = list(encode(chunk.to_pylist()))
        encoded_chunks.append(
            to_binary(
                np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE),
                lengths_to_offsets(list(map(len, ids))),
            )
        )
    return pa.concat_arrays(encoded_chunks)


def encode_word_lists(texts: pa.ListArray, encode: EncodeFunction) -> pa.Array:
    """Encode texts that are already split into words, passing only the distinct words to ``encode``."""
    words = texts.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(texts.value_lengths().to_numpy()), ids
        ),
        b"",
    )


class WordCache:
    """LRU cache of token IDs by word. When over its size limit, it evicts entries older than the median age.

    It holds no reference to its owning encoder, so both are freed as soon as a worker is done with them.
    """

    def __init__(self, max_bytes: int = WORD_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._ages = np.zeros(0, np.int32)

    def encode(self, texts: pa.ListArray, encode_misses: EncodeFunction) -> pa.Array:
        """Encode texts that are already split into words, using ``encode_misses`` for uncached words."""
        return encode_word_lists(
            texts, lambda words: self._look_up(words, encode_misses)
        )

    def _look_up(self, words: pa.Array, encode_misses: EncodeFunction) -> pa.Array:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, encode_misses(misses)])
        self._ages = np.pad(
            np.where(input_indices >= 0, 0, self._ages + 1), (0, len(misses))
        )
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            is_recent = self._ages <= np.median(self._ages)
            self._words, self._ids = self._words.filter(is_recent), self._ids.filter(
                is_recent
            )
            self._ages = self._ages[is_recent]
        return ids


class TextEncoder:
    """Text encoder that matches the output of ``tokenizers`` without special tokens, padding or truncation.

    A lowercasing tokenizer with an end-of-word suffix encodes each word independently of its context, so only
    uncached words are passed to the library. Any other tokenizer falls back to full-text encoding.
    """

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._ends_word = _word_end_mask(self._tokenizer)
        self._memo = WordCache()
        probe = pa.array([PROBE_TEXT])
        self.goes_by_word = self._ends_word is not None and self._by_word(
            probe
        ) == self._whole(probe)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each text and append ``end_id``. Null text is treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        ids = self._by_word(texts) if self.goes_by_word else self._whole(texts)
        return pc.binary_join_element_wise(
            ids, np.array(end_id, TOKEN_DTYPE).tobytes(), b""
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        return encode_word_lists(
            word_lists,
            lambda words: self._memo.encode(
                _split_trailing_punctuation(words), self._words
            ),
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        return encode_each(texts, self._ids)

    def _words(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha_ids = [
            self._together(chunk)
            for (chunk,) in iter_slices([words.filter(is_alpha)], ENCODE_SLICE_BYTES)
        ]
        ids = pa.concat_arrays([self._whole(words.filter(~is_alpha)), *alpha_ids])
        return ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as one string (twice as fast), or separately if any splits into multiple words."""
        ids = np.array(self._ids([" ".join(words.to_pylist())])[0], TOKEN_DTYPE)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_binary(ids, np.append(0, end_offsets))
            if len(end_offsets) == len(words)
            else self._whole(words)
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a boolean mask of end-of-word token IDs.

    Return ``None`` if any byte lacks an end-of-word token or an added token could be mistaken for ordinary words.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not suffix or any(
        byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
    ):
        return None
    if any(
        token.split() != [token] or f"a{token}".rstrip(TRAILING_PUNCTUATION).isalpha()
        for token in added_tokens
    ):
        return None
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return mask


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    """Split plain words into stem and punctuation: ``Hello!`` becomes ``hello`` and ``!``. Others are unchanged."""
    stems = pc.ascii_rtrim(words, TRAILING_PUNCTUATION)
    is_plain = pc.match_substring_regex(stems, PLAIN_WORD_PATTERN)
    words = pc.if_else(is_plain, pc.ascii_lower(words), words)
    word_lengths, stem_lengths = (
        pc.binary_length(part).to_numpy()
        for part in (words, pc.if_else(is_plain, stems, words))
    )
    buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_buffer()
    parts = to_binary(
        np.frombuffer(buffer, np.uint8),
        lengths_to_offsets(
            np.column_stack([stem_lengths, word_lengths - stem_lengths]).ravel()
        ),
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(parts) + 1, 2), parts.cast(pa.string())
    )


def make_text_encoder(
    spark: SparkSession, definition: str | Path, end_id: int
) -> EncodeFunction:
    """Read and broadcast the definition file, and return a function that runs :meth:`TextEncoder.encode` in tasks."""
    get_encoder = cache_per_worker(spark, TextEncoder, Path(definition).read_bytes())
    return lambda texts: get_encoder().encode(texts, end_id)
