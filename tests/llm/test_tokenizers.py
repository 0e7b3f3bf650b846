import base64
import hashlib
import weakref
from functools import partial

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.samples import DOCUMENTS_SCHEMA, LONG_TEXT, EDGE_CASE_TEXTS, as_ids
from tests.support import assert_rows_equal, frame, physical_plan
from tripflow.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, Codec
from tripflow.llm.queries import (
    BYTE_RANKS_FILE,
    WORD_TOKENIZER_FILE,
    byte_bpe_round_trip,
    load_corpus_table,
)
from tripflow.llm.tokenizer import TextEncoder, WordCache, encode_each, vocabulary_file

pieces = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\x1c",
        "'s",
        "'",
        "the",
        "É",
        "Σ",
        "\u0301",
        "7",
        "<|endoftext|>",
    ]
)
pieces |= st.sampled_from(
    ["The", "İ", ".", "?!", ",", "'S", "<|ENDOFTEXT|>", "</w>", "\u00a0"]
)
texts = st.lists(
    pieces | st.characters(exclude_categories=["Cs", "Cn"]), max_size=12
).map("".join)


def build_tiktoken_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def codecs(request):
    rank_file = vocabulary_file(request.param).read_bytes()
    return Codec(rank_file, SPLIT_PATTERN), build_tiktoken_encoding(rank_file)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(texts, min_size=1, max_size=5))
def test_byte_bpe_matches_tiktoken_and_round_trips(codecs, batch):
    codec, reference = codecs
    ids = codec.encode(pa.array(batch))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in batch]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in batch]


def test_codec_handles_rank_gaps_and_tokens_unreachable_by_merges():
    tokens = {bytes([byte]): byte for byte in range(256)} | {b"aa": 300, b"xyz": 400}
    rank_file = b"\n".join(
        base64.b64encode(token) + b" %d" % rank for token, rank in tokens.items()
    )
    ids = Codec(rank_file, SPLIT_PATTERN).encode(pa.array(["xyz aaa xyz"]))
    assert ids.to_pylist() == [
        build_tiktoken_encoding(rank_file).encode_ordinary("xyz aaa xyz")
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        Codec(b"YQ== 0", SPLIT_PATTERN)


def test_byte_bpe_handles_edge_case_texts_and_invalid_ids(spark):
    bpe = ByteBpe(spark, vocabulary_file(BYTE_RANKS_FILE))
    reference = build_tiktoken_encoding(vocabulary_file(BYTE_RANKS_FILE).read_bytes())
    rows = list(enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]))
    encoded = frame(spark, DOCUMENTS_SCHEMA, rows).select(
        "doc_id", bpe.encode(col("text")).alias("ids")
    )
    expected = [
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(encoded.select("*", bpe.decode(col("ids"))), expected)
    ids_df = frame(
        spark,
        "n int, ids array<int>",
        enumerate([None, [64, None], [64, -1], [64, 10**6], [64, 65]]),
    )
    assert_rows_equal(
        ids_df.select("n", bpe.decode(col("ids"))),
        enumerate([b"", None, None, None, b"ab"]),
    )
    assert (
        frame(spark, DOCUMENTS_SCHEMA, []).select(bpe.encode(col("text"))).collect()
        == []
    )


def test_round_trip_job_encodes_once_without_shuffle(spark, data_dir):
    reference = build_tiktoken_encoding(vocabulary_file(BYTE_RANKS_FILE).read_bytes())

    def make_expected_row(doc_id, text):
        ids = reference.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *[
                hashlib.sha256(x.encode()).hexdigest()
                for x in (" ".join(map(str, ids)), text)
            ],
        )

    result = byte_bpe_round_trip(spark, data_dir)
    assert (
        "Exchange" not in physical_plan(result)
        and physical_plan(result).count("apply(text") == 1
    )
    documents = (
        load_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(result, [make_expected_row(*row) for row in documents])


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    definition = vocabulary_file(request.param).read_bytes()
    return TextEncoder(definition), Tokenizer.from_buffer(definition)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(texts | st.sampled_from(EDGE_CASE_TEXTS), min_size=1, max_size=5))
def test_text_encoder_matches_reference_tokenizer(encoders, batch):
    encoder, reference = encoders
    actual = encoder.encode(pa.array(batch, pa.string()), end_id=2).to_pylist()
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for text in batch
    ]
    assert list(map(as_ids, actual)) == expected


def test_per_word_encoding_requires_end_of_word_suffix(encoders):
    encoder, reference = encoders
    assert encoder.goes_by_word == bool(reference.model.end_of_word_suffix)


@pytest.mark.parametrize(
    ("max_bytes", "encoded"), [(1000, ["a", "bb", "ccc"]), (0, ["a", "bb", "ccc", "a"])]
)
def test_words_are_reencoded_only_after_cache_overflow(max_bytes, encoded):
    cache_misses = []
    cache = WordCache(max_bytes)
    encode_lengths = partial(
        encode_each,
        encode=lambda batch: cache_misses.extend(batch) or zip(map(len, batch)),
    )
    for words in (["a", "bb", "a"], ["bb", "ccc"], ["a", "ccc"]):
        assert as_ids(
            cache.encode(pa.array([words]), encode_lengths)[0].as_py()
        ) == list(map(len, words))
    assert cache_misses == encoded


def test_used_encoder_is_freed_without_garbage_collection():
    encoder = TextEncoder(vocabulary_file(WORD_TOKENIZER_FILE).read_bytes())
    encoder.encode(pa.array(["Some words."]), end_id=0)
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None
