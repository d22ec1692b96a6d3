"""Count SentencePiece tokens per document without materializing each document's token ids.

Texts are split into pre-tokens at boundaries that no vocabulary piece can span. Each distinct
pre-token in the corpus is tokenized once, and its piece count is joined to the per-document
pre-token frequencies. Common pre-tokens, which would be hot keys in that join, are looked up
map-side in a size-limited broadcast table; all others go through a shuffle join.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightmart.llm.batches import (
    to_binary_array,
    flatten_bytes,
    limit_arrow_batch_size,
    iter_batch_slices,
)
from flightmart.llm.corpus import read_documents, resolve_tokenizer_path, sanitize_text
from flightmart.operators.joins import disable_broadcast
from flightmart.scratch import materialize

CONTEXT_WINDOW_TOKENS = 4096
# Maximum total size of the common pre-token table that is sent to every task.
MAX_COMMON_VOCAB_BYTES = 10 * 2**20

_ENTRY_BYTES = 12
_SPACE_MARKER = "▁"
# A Unicode noncharacter. No piece contains it, so it stops the model's leading space from merging
# with the text that follows.
_SENTINEL = "\U0010ffff"
_COUNT_BUFFER_BYTES = 16 * 2**20
_FREQUENCIES_SCHEMA = (
    "doc_id long, text_hash long, n_bytes long, pre_token binary, count long"
)


def count_tokens(
    docs: DataFrame, model_path: str, max_common_bytes: int = MAX_COMMON_VOCAB_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and long texts are not truncated. Duplicate rows and
    rows with null ids are preserved, other columns are ignored, and empty input gives empty output.
    Raises ``ValueError`` unless the model uses byte fallback and leaves text unnormalized.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model = Path(model_path).read_bytes()
    joinable = _mergeable_byte_pairs(SentencePieceProcessor(model_proto=model))
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        sanitize_text().alias("text"),
    )
    vocabulary = materialize(
        texts.select("text")
        .mapInArrow(partial(_count_pre_tokens, joinable), "pre_token binary, uses long")
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(
            partial(_count_pieces, model), "pre_token binary, uses long, pieces long"
        )
    )
    common = _select_frequent_pre_tokens(vocabulary, max_common_bytes)
    frequencies = texts.mapInArrow(
        partial(_count_per_document, joinable, common), _FREQUENCIES_SCHEMA
    )

    # Subtotal rows have a null pre-token. Give them a per-document join key to avoid skew.
    join_key = F.coalesce(
        "pre_token", F.xxhash64("doc_id", "text_hash").cast("string").cast("binary")
    )
    piece_counts = disable_broadcast(
        vocabulary.select(F.col("pre_token").alias("key"), "pieces")
    )
    token_count = F.col("count") * F.when(F.isnull("pre_token"), 1).otherwise(
        F.col("pieces")
    )
    return (
        frequencies.withColumn("key", join_key)
        .join(piece_counts, "key", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum(token_count).alias("tokens"),
            F.count("n_bytes").alias("copies"),
        )
        .select(
            "*", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        )
        .select("doc_id", "n_bytes", F.expr("tokens DIV copies").alias("n_tokens"))
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window."""
    model_path = resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts_df = count_tokens(read_documents(spark, data_dir), model_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_WINDOW_TOKENS)


def _mergeable_byte_pairs(model: SentencePieceProcessor) -> np.ndarray:
    """Return a flat mask of the byte pairs that can be adjacent within a piece or a character."""
    probe = " A  ﬁＡ\t\n"
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARKER)
    if not preserves_text or not model.is_byte(model.encode(_SENTINEL)[-1]):
        raise ValueError(
            "The model must fall back to bytes and must not normalise texts."
        )
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for piece_id in range(model.get_piece_size()):
        if not (
            model.is_byte(piece_id)
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
        ):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()
            for pair in zip(piece, piece[1:]):
                joinable[pair] = True
    return joinable.ravel()


def _pre_tokenize(joinable: np.ndarray, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts in order, and the number of pre-tokens per text."""
    prefixed = pc.utf8_replace_slice(
        pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
    )
    data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).cast(pa.binary()), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _count_pre_tokens(
    joinable: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial pre-token counts for a partition, pre-aggregated in a bounded buffer."""

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(partial_counts).group_by(
            "values", use_threads=False
        )
        sums = groups.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
        return sums.rename_columns(["pre_token", "uses"]).to_batches()

    partial_counts = []
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            pre_tokens, _ = _pre_tokenize(joinable, batch["text"][row_slice])
            partial_counts.append(
                pa.RecordBatch.from_struct_array(pc.value_counts(pre_tokens))
            )
            if sum(counts.nbytes for counts in partial_counts) > _COUNT_BUFFER_BYTES:
                yield from merge_counts(partial_counts)
                partial_counts = []
    if partial_counts:
        yield from merge_counts(partial_counts)


def _count_pieces(
    model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=model)
    num_sentinel_pieces = len(processor.encode(_SENTINEL))
    for batch in batches:
        prefixed = [
            _SENTINEL + pre_token.decode()
            for pre_token in batch["pre_token"].to_pylist()
        ]
        piece_counts = [
            len(ids) - num_sentinel_pieces
            for ids in processor.encode(prefixed, num_threads=1)
        ]
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _select_frequent_pre_tokens(vocabulary: DataFrame, max_bytes: int) -> pa.Table:
    """Return the most frequent pre-tokens that fit in ``max_bytes``, using a histogram cutoff."""
    candidates = vocabulary.withColumns(
        {
            "level": F.floor(4 * F.log2("uses")),
            "bytes": F.length("pre_token") + _ENTRY_BYTES,
        }
    ).filter(F.col("bytes") <= max_bytes / 16)
    histogram = sorted(candidates.groupBy("level").sum("bytes").collect(), reverse=True)
    cumulative_bytes = np.cumsum([size for _, size in histogram])
    selected_levels = [
        level
        for (level, _), total in zip(histogram, cumulative_bytes)
        if total <= max_bytes
    ]
    return (
        candidates.filter(F.col("level").isin(selected_levels))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_per_document(
    joinable: np.ndarray, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token subtotal for common pre-tokens, and frequencies for the rest."""
    common_piece_counts = dict(
        zip(common["pre_token"].to_numpy(), common["pieces"].to_numpy().tolist())
    )
    column_names = ["doc_id", "text_hash", "n_bytes", "pre_token", "count"]
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        pre_tokens, lengths = _pre_tokenize(joinable, docs["text"])
        encoded = pre_tokens.dictionary_encode()
        packed_pairs = (
            np.repeat(np.arange(len(docs)) << 32, lengths) | encoded.indices.to_numpy()
        )
        unique_pairs, frequency = np.unique(packed_pairs, return_counts=True)
        doc_idx = unique_pairs >> 32
        dict_idx = unique_pairs & 0xFFFFFFFF
        dictionary = encoded.dictionary.to_numpy(zero_copy_only=False)
        piece_counts = np.array(
            [common_piece_counts.get(pre_token, 0) for pre_token in dictionary],
            np.int64,
        )[dict_idx]

        keys = docs.select(["doc_id", "text_hash"])
        n_bytes = pc.binary_length(docs["text"]).cast(pa.int64())
        subtotal = np.bincount(doc_idx, frequency * piece_counts, len(docs)).astype(
            np.int64
        )
        null_pre_tokens = pa.nulls(len(docs), pa.binary())
        yield pa.record_batch(
            [*keys.columns, n_bytes, null_pre_tokens, subtotal], column_names
        )

        rare_idx = np.flatnonzero(piece_counts == 0)
        rare_columns = (
            pa.nulls(len(rare_idx), pa.int64()),
            encoded.dictionary.take(dict_idx[rare_idx]),
            frequency[rare_idx],
        )
        yield pa.record_batch(
            [*keys.take(doc_idx[rare_idx]).columns, *rare_columns], column_names
        )
