"""Byte-level BPE: encode text to token ids with byte offsets, and decode ids back to bytes."""

import base64
import hashlib
import heapq
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.batches import (
    batch_udf,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from flightmart.llm.corpus import (
    read_documents,
    resolve_tokenizer_path,
    sanitize_text,
    with_struct_fields,
)
from flightmart.llm.pre_tokens import PreTokenizer

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Maximum pre-token length in bytes for vectorized merging, and the pre-token cache size limit.
_SHORT_BYTES, _CACHED_PRE_TOKENS = 48, 200_000
_NO_RANK = 2**31 - 1


class BytePairEncoder:
    """Merges the lowest-ranked adjacent pair, leftmost first, until no ranked pair remains."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._pre_tokenizer = PreTokenizer()
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # get_indexer returns -1 for unknown pairs, which selects the trailing _NO_RANK sentinel.
        self._pair_ranks = np.array([*merges.values(), _NO_RANK])
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ``ids`` and the byte ``offsets`` at which the tokens start."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._pre_tokenizer.boundaries(data, text_offsets)
        pre_tokens = to_binary_array(data, split_offsets).dictionary_encode()
        packed, packed_offsets = flatten_bytes(
            self._tokens_of(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        ids, lengths = packed.view(np.int32).reshape(-1, 2).T
        bounds = packed_offsets[np.searchsorted(split_offsets, text_offsets)] // 8
        starts = lengths_to_offsets(lengths)[:-1] - np.repeat(
            text_offsets[:-1], np.diff(bounds)
        )
        fields = [
            pa.ListArray.from_arrays(bounds, arr.astype(np.int32))
            for arr in (ids, starts)
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "offsets"])

    def _tokens_of(self, unique_pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as packed (token id, byte length) pairs."""
        pre_tokens = unique_pre_tokens.to_numpy(zero_copy_only=False).tolist()
        if len(self._cache) > _CACHED_PRE_TOKENS:
            self._cache.clear()
        short_pre_tokens = []
        for pre_token in set(pre_tokens).difference(self._cache):
            if pre_token in self._ranks:
                self._cache[pre_token] = _pack_tokens(
                    [(self._ranks[pre_token], len(pre_token))]
                )
            elif len(pre_token) <= _SHORT_BYTES:
                short_pre_tokens.append(pre_token)
        if short_pre_tokens:
            self._cache.update(
                zip(short_pre_tokens, self._merge_short(short_pre_tokens))
            )
        packed = [
            self._cache.get(piece) or self._merge_long(piece) for piece in pre_tokens
        ]
        return pa.array(packed, pa.large_binary())

    def _merge_short(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Encode short pre-tokens in vectorized passes, with at most one merge each per pass."""
        data, offsets = flatten_bytes(pa.array(pre_tokens, pa.large_binary()))
        is_first = np.zeros(len(data), bool)
        is_first[offsets[:-1]] = True
        # The id of the token that starts at each byte, or -1 within a token.
        token_at = self._byte_ids[data]
        active = np.arange(len(data))
        while len(active):
            ids = token_at[active]
            first_indices = np.flatnonzero(is_first[active])
            rank = self._pair_ranks[
                self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ]
            rank[first_indices - 1] = _NO_RANK
            best_pairs = np.minimum.reduceat(
                rank << 32 | np.arange(len(active)), first_indices
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            left = best_pairs[can_merge] & 0xFFFFFFFF
            token_at[active[left]], token_at[active[left + 1]] = rank[left], -1
            keep_mask = np.repeat(can_merge, np.diff(first_indices, append=len(active)))
            keep_mask[left + 1] = False
            active = active[keep_mask]
        starts = np.flatnonzero(token_at >= 0)
        tokens = np.column_stack([token_at[starts], np.diff(starts, append=len(data))])
        packed = to_binary_array(
            tokens.astype(np.int32), 8 * np.searchsorted(starts, offsets)
        )
        return packed.to_numpy(zero_copy_only=False)

    def _merge_long(self, pre_token: bytes) -> bytes:
        """Encode a pre-token of any length in O(n log n) using a heap of candidate merges."""
        size = len(pre_token)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and (middle := ends[left]) < size:
                if (
                    rank := self._ranks.get(pre_token[left : ends[middle]])
                ) is not None:
                    heapq.heappush(heap, (rank, left, middle, ends[middle]))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, left, middle, end = heapq.heappop(heap)
            if ends[left] == middle and ends[middle] == end:
                ends[left], ends[middle], prev_starts[end] = end, 0, left
                push_candidate(prev_starts[left])
                push_candidate(left)
        tokens = [pre_token[start:end] for start, end in enumerate(ends) if end]
        return _pack_tokens([(self._ranks[token], len(token)) for token in tokens])


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one Base64-encoded token and its rank per line."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add each text's token ``ids`` and the byte ``offsets`` at which the tokens start.

    Uses no special tokens and requires no shuffle. Null and empty texts get empty arrays.
    See the package docstring for long texts, duplicate rows, extra columns and empty input.
    """
    return_type = "struct<ids: array<int>, offsets: array<int>>"
    encode_udf = batch_udf(
        docs.sparkSession, BytePairEncoder(ranks).encode, return_type
    )
    return with_struct_fields(docs, encode_udf(sanitize_text()))


def decode_documents(
    df: DataFrame, ranks: Mapping[bytes, int], span: tuple[Column, Column] | None = None
) -> DataFrame:
    """Decode the token ``ids`` into a binary ``decoded`` column.

    If ``span`` is given as a ``[start, end)`` byte range, only tokens that start within it are
    decoded. The result is null for null ids or if any id is out of vocabulary.
    """
    vocab_ids = pd.Index(list(ranks.values()))
    tokens = pa.array(list(ranks), pa.binary())

    def decode(ids: pa.ListArray) -> pa.Array:
        indices = vocab_ids.get_indexer(ids.flatten().fill_null(-1).to_numpy())
        bounds = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        pieces = tokens.take(pa.array(indices, mask=indices < 0))
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, pieces, mask=ids.is_null()), b""
        )

    ids = F.col("ids")
    if span is not None:
        ids = F.filter(
            ids, lambda _, i: F.col("offsets")[i].between(span[0], span[1] - 1)
        )
    return df.withColumn("decoded", batch_udf(df.sparkSession, decode, "binary")(ids))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums for verifying a tokenized corpus."""
    ranks = read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    encoded_df = encode_documents(read_documents(spark, data_dir), ranks)
    return decode_documents(encoded_df, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        batch_udf(spark, _checksums, "string")("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _pack_tokens(tokens: list[tuple[int, int]]) -> bytes:
    return np.array(tokens, np.int32).tobytes()


def _checksums(ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().to_numpy().astype("<u4")
    bounds = pairwise(lengths_to_offsets(ids.value_lengths().to_numpy()))
    return pa.array(
        [hashlib.sha256(flat_ids[start:end]).hexdigest() for start, end in bounds]
    )
