"""Byte-level BPE tokenization using a SentencePiece model built from a merge rank file."""

import base64
import struct
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from tripflow.llm.batches import (
    apply_arrow_udf,
    from_binary,
    lengths_to_offsets,
    cache_per_worker,
    iter_slices,
    to_python_strings,
)
from tripflow.llm.tokenizer import (
    TOKEN_DTYPE,
    TOKENIZE_SLICE_BYTES,
    WordCache,
    encode_each,
)

# Pre-tokenization pattern used by GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SentencePiece merges characters, so map bytes to code points from U+0100, none of which it treats as special.
BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
CHAR_TO_BYTE = {code_point: byte for byte, code_point in BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece model protobuf.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT = 1
PIECE_SCORE = 2
PIECE_TYPE = 3
UNKNOWN = 2
MODEL_TYPE, BPE = 3, 2
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5


class ByteBpe:
    """Column functions that encode text to token IDs and back, matching tiktoken's IDs for the same ranks.

    Each line of the rank file contains a Base64 token and its rank. The file is read on the driver and broadcast.
    There are no special tokens. Each row is processed independently and in full, so there is no shuffle, and
    duplicate rows, extra columns and empty tables need no special handling.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, pattern: str = SPLIT_PATTERN
    ):
        self._codec = cache_per_worker(
            spark,
            lambda rank_data: Codec(rank_data, pattern),
            Path(rank_file).read_bytes(),
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token IDs. Null or empty text produces an empty array."""
        get_codec = self._codec
        return apply_arrow_udf(
            lambda texts: get_codec().encode(texts),
            "array<int>",
            text,
            slice_bytes=TOKENIZE_SLICE_BYTES,
        )

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes. A null array produces empty bytes; a null or unknown ID makes the result null."""
        get_codec = self._codec
        return apply_arrow_udf(
            lambda id_lists: get_codec().decode(id_lists),
            "binary",
            coalesce(ids, array()),
        )


class Codec:
    """Worker-side BPE encoder and decoder. A piece's ID in the model is its index in rank order."""

    def __init__(self, rank_data: bytes, pattern: str):
        entries = (line.split() for line in rank_data.splitlines() if line.strip())
        ranked_tokens = sorted(
            (int(rank), base64.b64decode(token)) for token, rank in entries
        )
        ranks, pieces = zip(
            *[(rank, _bytes_to_chars(token)) for rank, token in ranked_tokens if token]
        )
        if sum(len(piece) == 1 for piece in pieces) != len(BYTE_TO_CHAR):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )
        self._pattern = regex.compile(pattern)
        self._ranks = ranks
        self._rank_of = dict(zip(pieces, ranks))
        self._model = SentencePieceProcessor(model_proto=serialize_model(pieces, ranks))
        self._memo = WordCache()
        bytes_by_rank = dict(
            zip(
                ranks,
                map(_chars_to_bytes, self._model.id_to_piece(list(range(len(ranks))))),
            )
        )
        self._bytes = pa.array(
            [bytes_by_rank.get(rank) for rank in range(ranks[-1] + 2)], pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split each text into pre-tokens and encode them as token IDs."""
        chunks = (to_python_strings(chunk) for (chunk,) in iter_slices([texts]))
        pre_tokens = [
            pa.array(list(map(self._pattern.findall, chunk)), pa.list_(pa.string()))
            for chunk in chunks
        ]
        encoded = self._memo.encode(
            pa.concat_arrays(pre_tokens),
            lambda uncached: encode_each(uncached, self._merge),
        )
        ids, offsets = from_binary(encoded, TOKEN_DTYPE)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._bytes) - 1
        tokens = self._bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(id_lists.value_lengths().to_numpy()), tokens
            ),
            b"",
        )

    def _merge(self, pre_tokens: list[str]) -> list[list[int]]:
        """Apply BPE merges. A pre-token in the vocabulary maps to one token, even if no merge sequence produces it."""
        pieces = [_bytes_to_chars(pre_token.encode()) for pre_token in pre_tokens]
        return [
            (
                [self._rank_of[piece]]
                if piece in self._rank_of
                else [self._ranks[piece_id] for piece_id in piece_ids]
            )
            for piece, piece_ids in zip(
                pieces, self._model.encode(pieces, num_threads=1)
            )
        ]


def serialize_model(pieces: Sequence[str], ranks: Sequence[int]) -> bytes:
    """Serialize a BPE model that skips normalization and merges the lowest-ranked pair first, leftmost on ties."""
    scored_pieces = [
        {PIECE_TEXT: piece.encode(), PIECE_SCORE: -float(rank)}
        for piece, rank in zip(pieces, ranks)
    ]
    scored_pieces.append({PIECE_TEXT: b"<unk>", PIECE_TYPE: UNKNOWN})
    normalizer = {
        NORMALIZER_NAME: b"identity",
        ADD_DUMMY_PREFIX: 0,
        REMOVE_EXTRA_WHITESPACES: 0,
        ESCAPE_WHITESPACES: 0,
    }
    specs = {
        TRAINER_SPEC: _encode_message({MODEL_TYPE: BPE}),
        NORMALIZER_SPEC: _encode_message(normalizer),
    }
    return b"".join(
        _encode_message({PIECES: _encode_message(piece)}) for piece in scored_pieces
    ) + _encode_message(specs)


def _encode_message(fields: dict[int, bytes | float | int]) -> bytes:
    """Encode numbered fields in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CHAR)


def _chars_to_bytes(piece: str) -> bytes:
    return piece.translate(CHAR_TO_BYTE).encode("latin-1")
