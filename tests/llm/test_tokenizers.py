"""Test token counts and byte-level BPE against SentencePiece and tiktoken."""

import hashlib
import sys
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightmart.llm import byte_bpe
from flightmart.llm.batches import to_binary_array, flatten_bytes
from flightmart.llm.corpus import resolve_tokenizer_path
from flightmart.llm.pre_tokens import PreTokenizer
from flightmart.llm.token_counts import count_tokens, token_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    generate_random_strings,
    make_documents_df,
)
from tests.rows import make_df

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [*"''''stremvld  \n\t1é日.▁\xa0😀", "the", "'ll", "'re"]


def load_reference_tokenizer(
    name: str = byte_bpe.RANKS_FILE,
) -> tuple[dict[bytes, int], tiktoken.Encoding]:
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(name))
    return ranks, tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_pretokenizer_boundaries_match_regex():
    samples = (
        generate_random_strings(EDGE_CASE_FRAGMENTS, 20_000, longest=12)
        + EDGE_CASE_TEXTS[1:]
    )
    data, offsets = flatten_bytes(pa.array(samples))
    actual = to_binary_array(data, PreTokenizer().boundaries(data, offsets)).to_pylist()
    assert actual == [
        pre_token.encode()
        for text in samples
        for pre_token in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_code_point_classes_match_tiktoken():
    # With these ranks, a character merges with the previous one only within the same pre-token.
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {bytes([a, b]): 256 * a + b for a in b"a1." for b in range(256)}
    encoding = tiktoken.Encoding(
        "pairs", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(f"a{c} 1{c} .{c} " for c in map(chr, code_points))
    ids = (
        byte_bpe.BytePairEncoder(ranks).encode(pa.array([text])).field("ids").flatten()
    )
    assert np.array_equal(ids, encoding.encode_ordinary(text))


@pytest.mark.parametrize("name", [byte_bpe.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_bpe_merges_match_tiktoken_for_short_and_long_pre_tokens(name, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_CACHED_PRE_TOKENS", 100)
    ranks, encoding = load_reference_tokenizer(name)
    encoder = byte_bpe.BytePairEncoder(ranks)
    long_words = generate_random_strings([*"aaaeenthé", "ing"], 300, longest=400)
    for samples in (
        EDGE_CASE_TEXTS[1:],
        generate_random_strings(EDGE_CASE_FRAGMENTS, 2000),
        long_words,
        [""],
        EDGE_CASE_TEXTS[1:],
    ):
        ids = encoder.encode(pa.array(samples)).field("ids").to_pylist()
        assert ids == encoding.encode_ordinary_batch(samples)


def test_offsets_match_token_boundaries_and_spans_decode(spark):
    ranks, encoding = load_reference_tokenizer()
    encoded_df = byte_bpe.encode_documents(
        make_documents_df(spark, EDGE_CASE_TEXTS), ranks
    )
    rows = collect_by_id(
        byte_bpe.decode_documents(encoded_df, ranks), "ids", "offsets", "decoded"
    )
    for text, (ids, offsets, decoded) in zip(EDGE_CASE_TEXTS, rows, strict=True):
        assert decoded == (text or "").encode()
        assert (
            offsets
            == [0, *accumulate(map(len, encoding.decode_tokens_bytes(ids)))][:-1]
        )
    span_df = byte_bpe.decode_documents(
        encoded_df.filter("doc_id = 5"), ranks, (F.lit(3), F.lit(9))
    )
    assert collect_by_id(span_df, "decoded") == [b" words"]


def test_unknown_and_null_ids_decode_to_null(spark):
    rows = list(enumerate([[64], [64, 10**6], [None], None, [], [65]]))
    encoded_df = make_df(spark, "doc_id long, ids array<int>", rows)
    decoded_df = byte_bpe.decode_documents(encoded_df, load_reference_tokenizer()[0])
    assert collect_by_id(decoded_df, "decoded") == [b"a", None, None, None, b"", b"b"]


@pytest.mark.parametrize("common", [0, 400, 10**7])
def test_token_counts_are_exact_for_any_broadcast_size(spark, common):
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=model_path)
    samples = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(EDGE_CASE_FRAGMENTS, 1500),
        generate_text("de", 20_000, 0),
    ]
    counts = collect_by_id(
        count_tokens(make_documents_df(spark, samples), model_path, common),
        "n_bytes",
        "n_tokens",
    )
    assert counts == [
        (len((t or "").encode()), len(model.encode(t or ""))) for t in samples
    ]


def test_token_counts_and_bpe_round_trip_match_reference_on_stored_corpus(
    spark, tiny_dir
):
    texts = (
        pq.read_table(f"{tiny_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )
    counts = collect_by_id(token_counts(spark, tiny_dir), "n_tokens", "over_limit")
    assert counts == [(len(ids), len(ids) > 4096) for ids in model.encode(texts)]

    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    round_trip_df = byte_bpe.byte_bpe_round_trip(spark, tiny_dir)
    assert collect_by_id(round_trip_df, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (
            len(ids),
            sha256_hex(np.array(ids, "<u4").tobytes()),
            sha256_hex(text.encode()),
        )
        for text, ids in zip(
            texts, load_reference_tokenizer()[1].encode_ordinary_batch(texts)
        )
    ]
