"""Document quality classifier: a factorisation machine over word, structure and metadata features.

Each feature has a weight and a short vector of latent factors, and pairwise interactions are dot
products of those vectors. The sum over all pairs is half of (the square of the sum minus the sum of
the squares), so scoring is linear in the number of features (Rendle, 2010).
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flightmart.llm.batches import batch_udf
from flightmart.llm.corpus import (
    in_fold,
    read_documents,
    read_labels,
    sample_training_documents,
    sanitize_text,
    with_struct_fields,
)
from flightmart.llm.fitting import (
    SPARSE_ROW_SCHEMA,
    optimize_adam,
    sigmoid,
    to_dense,
    to_sparse,
    hellinger_normalize,
)

TRAINING_DOCUMENTS = 10_000
NUM_FACTORS = 8
QUALITY_THRESHOLD = 0.3

_WORD_BUCKETS, _METADATA_BUCKETS = 4096, 256
# Character groups whose relative frequencies are used as structural features.
_CHARACTER_GROUPS = (
    ascii_uppercase,
    digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]=_~^",
    " \t",
    "\n",
)
_GROUP_MEMBERSHIP = np.array(
    [[chr(b) in group for b in range(256)] for group in _CHARACTER_GROUPS], float
)
# Each statistic is interpolated between its two nearest knots, so its effect can be nonlinear.
_KNOTS = np.linspace(0, 1, 12)
_NUM_STATISTICS = len(_CHARACTER_GROUPS) + 4
_NUM_FEATURES = _WORD_BUCKETS + _NUM_STATISTICS * len(_KNOTS) + _METADATA_BUCKETS


@dataclass(frozen=True)
class FactorisationMachine:
    """Model with one ``weights`` and ``factors`` row per feature, and its ``metadata`` columns."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of features."""
        square_of_sums = np.square(features @ self.factors).sum(axis=1)
        sum_of_squares = np.square(features) @ np.square(self.factors).sum(axis=1)
        return (
            self.bias + features @ self.weights + (square_of_sums - sum_of_squares) / 2
        )

    def gradients(self, features: np.ndarray, errors: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of ``errors @ logits`` with respect to bias, weights and factors."""
        all_terms = features.T @ (errors[:, None] * (features @ self.factors))
        self_terms = (errors @ np.square(features))[:, None] * self.factors
        return [errors.sum(keepdims=True), errors @ features, all_terms - self_terms]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_documents: int = TRAINING_DOCUMENTS,
) -> FactorisationMachine:
    """Fit a model to ``label`` (1 for good, 0 for poor) on at most ``max_documents`` documents.

    Both classes get the same sample quota, and sample weights restore their true proportions. Null
    labels and labels without a document are ignored. With no usable labels, scores are about 0.5.
    """
    inputs = docs.select(
        "doc_id", "text", _metadata_buckets(docs, metadata).alias("metadata")
    )
    features_udf = batch_udf(
        docs.sparkSession,
        lambda *cols: to_sparse(_extract_features(*cols)),
        SPARSE_ROW_SCHEMA,
    )
    examples = (
        sample_training_documents(inputs, labels, max_documents)
        .select(
            "doc_id",
            "label",
            "weight",
            features_udf(sanitize_text(), "metadata").alias("features"),
        )
        .toArrow()
    )
    order = np.argsort(examples["doc_id"].to_numpy())
    is_good = examples["label"].to_numpy() == 1
    sample_weights = examples["weight"].to_numpy()
    factors = np.random.default_rng(0).normal(0, 0.01, (_NUM_FEATURES, NUM_FACTORS))
    model = FactorisationMachine(
        np.zeros(1), np.zeros(_NUM_FEATURES), factors, tuple(metadata)
    )
    parameters = [model.bias, model.weights, model.factors]

    def compute_gradients(batch_indices: np.ndarray) -> list[np.ndarray]:
        rows = order[batch_indices]
        features = to_dense(examples["features"], rows, _NUM_FEATURES).astype(
            np.float64
        )
        errors = (sigmoid(model.logits(features)) - is_good[rows]) * sample_weights[
            rows
        ]
        grads = model.gradients(features, errors / sample_weights[rows].sum())
        return [grad + 2e-4 * param for grad, param in zip(grads, parameters)]

    optimize_adam(
        parameters,
        compute_gradients,
        len(order),
        steps=400 + len(order) // 25,
        rate=0.03,
    )
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Add ``score``, the probability that a document is good, in one pass without a shuffle.

    Null and empty texts are scored as having no words, and null metadata is treated as its own
    category. See the package docs for the handling of long texts, duplicate rows, extra columns
    and empty input.
    """

    def predict_proba(texts: pa.Array, metadata: pa.ListArray) -> pa.Array:
        features = _extract_features(texts, metadata).astype(np.float64)
        return pa.array(sigmoid(model.logits(features)).round(9))

    score_udf = batch_udf(docs.sparkSession, predict_proba, "double")
    metadata = _metadata_buckets(docs, model.metadata)
    return with_struct_fields(
        docs, F.struct(score_udf(sanitize_text(), metadata).alias("score"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    scored = score_quality(docs, fit_quality_model(docs, labels, metadata=["n_chars"]))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _metadata_buckets(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value to a bucket, first binning numeric values on a log2 scale."""
    buckets = []
    for name in columns:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.floor(F.log2(1 + F.abs(value.cast("double"))))
        buckets.append(F.pmod(F.xxhash64(F.lit(name), value), F.lit(_METADATA_BUCKETS)))
    return F.array(*buckets).cast("array<int>")


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> np.ndarray:
    word_counts = np.empty((len(texts), _WORD_BUCKETS), np.float32)
    statistics = np.empty((len(texts), _NUM_STATISTICS, 1))
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
        word_counts[row] = np.bincount(hashes % _WORD_BUCKETS, minlength=_WORD_BUCKETS)
        statistics[row, :, 0] = _text_statistics(text, hashes)
    knot_weights = np.maximum(0, 1 - np.abs(statistics - _KNOTS) / _KNOTS[1]).reshape(
        len(texts), -1
    )
    metadata_flags = np.zeros((len(texts), _METADATA_BUCKETS))
    metadata_flags[
        pc.list_parent_indices(metadata).to_numpy(), metadata.flatten().to_numpy()
    ] = 1
    return np.hstack(
        [hellinger_normalize(word_counts), knot_weights, metadata_flags],
        dtype=np.float32,
    )


def _text_statistics(text: bytes, word_hashes: np.ndarray) -> list[float]:
    """Compute character frequencies, length and distinct word/trigram/line ratios, in [0, 1]."""
    char_counts = _GROUP_MEMBERSHIP @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    trigram_hashes = word_hashes[:-2] << 30 ^ word_hashes[1:-1] << 15 ^ word_hashes[2:]
    line_hashes = np.fromiter(
        map(zlib.crc32, filter(None, text.splitlines())), np.int64
    )
    return [
        *np.sqrt(char_counts / max(len(text), 1)),
        min(np.log1p(len(word_hashes)) / 10, 1),
        *map(_distinct_ratio, (word_hashes, trigram_hashes, line_hashes)),
    ]


def _distinct_ratio(values: np.ndarray) -> float:
    sorted_values = np.sort(values)
    return (1 + np.count_nonzero(sorted_values[1:] != sorted_values[:-1])) / max(
        len(values), 1
    )
