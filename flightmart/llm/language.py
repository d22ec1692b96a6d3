"""Language identification using error-correcting output codes.

Each language has a codeword, and one linear classifier over hashed byte n-grams predicts each bit
(Dietterich and Bakiri, 1995). Loss-weighted decoding picks the nearest codeword, weighting each bit
by its training accuracy for that language (Escalera, Pujol and Radeva, 2010).
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.batches import BATCH_ROWS, batch_udf, byte_masks, count_patterns
from flightmart.llm.corpus import (
    in_fold,
    read_documents,
    sample_training_documents,
    uniform,
    sanitize_text,
    with_struct_fields,
    split_words,
)
from flightmart.llm.fitting import (
    SPARSE_ROW_SCHEMA,
    optimize_adam,
    sigmoid,
    to_dense,
    to_sparse,
    hellinger_normalize,
)

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 3000
# A prediction is ambiguous if its score exceeds the runner-up's by less than this.
MIN_MARGIN = 0.3

_BUCKET_BITS = 13
_NGRAM_MASKS = byte_masks([range(2), range(3), range(4)])
# Map ASCII digits, punctuation and whitespace to the zero byte, which marks a word boundary.
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b) in ascii_letters else 0 for b in range(256)
)
_EXCERPT_WORDS = 8
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, margin: double, ambiguous: boolean>"
)

# Loads the n-gram profiles of the training examples at the given indices.
_ProfileLoader = Callable[[np.ndarray | slice], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``code`` and ``trust`` are languages x bits; ``weights`` is buckets x bits."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, bit_logits: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted loss against its codeword."""
        losses = np.logaddexp(0, -bit_logits) @ (self.trust * (self.code > 0)).T
        losses += np.logaddexp(0, bit_logits) @ (self.trust * (self.code < 0)).T
        # Codewords differ in half of their bits, so twice the mean loss is a log-odds.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        """Predict the language of each text, returning the fields ``identify_languages`` adds."""
        is_known = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_known = is_known & (self.languages != [UNDETERMINED])
        probs = (
            self.decode(_ngram_profiles(texts) @ self.weights).round(9)
            * is_known[:, None]
        )
        *_, runner_up, best = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1).T
        labels = np.where(
            is_known, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        fields = [
            labels,
            best,
            best - runner_up,
            ~is_known | (best - runner_up < min_margin),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "margin", "ambiguous"]
        )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for up to six languages, otherwise Hadamard rows."""
    if num_languages <= 6:
        rows = 2 ** np.arange(num_languages) // 2
        width = 2 ** (num_languages - 1)
    else:
        rows = np.arange(num_languages)
        width = max(32, 2 ** (num_languages - 1).bit_length())
    code = 1.0 - 2 * (np.bitwise_count(rows[:, None] & np.arange(width)) % 2)
    return np.unique(code[:, (code < 0).any(axis=0)], axis=1)


def fit_language_model(
    docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_documents``, balanced across languages.

    Each document yields two examples, its full text and a short excerpt, so the model also handles
    short texts. Rows with no id, no language or no letters are ignored. If no rows remain, the
    model predicts ``UNDETERMINED`` for every text.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    sample = sample_training_documents(
        docs.select("doc_id", "text"), labels, max_documents
    )
    profile_udf = batch_udf(
        docs.sparkSession,
        lambda texts: to_sparse(_ngram_profiles(texts)),
        SPARSE_ROW_SCHEMA,
    )
    parts = F.posexplode(
        F.array(sanitize_text(), _extract_excerpt(sanitize_text()))
    ).alias("part", "text")
    examples = (
        sample.select("doc_id", "label", parts)
        .filter(F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "part", "label", profile_udf("text").alias("profile"))
        .toArrow()
    )
    order = np.lexsort([examples["part"].to_numpy(), examples["doc_id"].to_numpy()])

    def load_profiles(indices: np.ndarray | slice) -> np.ndarray:
        return to_dense(examples["profile"], order[indices], 2**_BUCKET_BITS)

    languages, label_ids = np.unique(
        examples["label"].take(order).to_pylist(), return_inverse=True
    )
    code = build_codewords(max(len(languages), 1))
    weights = _fit_bit_classifiers(load_profiles, code[label_ids])
    reliability = _compute_bit_reliability(load_profiles, label_ids, code, weights)
    return LanguageModel(
        languages.tolist() or [UNDETERMINED], code, weights, reliability
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, its ``margin`` over the runner-up, and ``ambiguous``.

    Only the text is read, in one pass without a shuffle. Text that is null or has no letters is
    ``und``, ambiguous, with score 0. Ties go to the first language in order. See the package docs
    for the handling of duplicate rows, other columns and empty tables.
    """
    predict_udf = batch_udf(
        docs.sparkSession,
        lambda texts: model.predict(texts, min_margin),
        _PREDICTION_SCHEMA,
    )
    return with_struct_fields(docs, predict_udf(sanitize_text()))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of them from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "margin", "ambiguous"
    )


def _ngram_profiles(texts: pa.Array) -> np.ndarray:
    counts = np.empty((len(texts), 2**_BUCKET_BITS), np.float32)
    for row, text in enumerate(
        pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    ):
        counts[row] = count_patterns(
            text.translate(_LETTERS_ONLY), _NGRAM_MASKS, _BUCKET_BITS
        )
    # Ignore n-grams with no letters, which hash to the first bucket.
    counts[:, 0] = 0
    return hellinger_normalize(counts)


def _extract_excerpt(text: Column) -> Column:
    start = 1 + F.floor(uniform(F.lit("start"), "doc_id") * F.size(split_words(text)))
    length = 1 + F.floor(uniform(F.lit("length"), "doc_id") * _EXCERPT_WORDS)
    return F.array_join(
        F.slice(split_words(text), start.cast("int"), length.cast("int")), " "
    )


def _fit_bit_classifiers(load_profiles: _ProfileLoader, bits: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of ``bits``."""
    weights = np.zeros((2**_BUCKET_BITS, bits.shape[1]), np.float32)

    def compute_gradients(indices: np.ndarray) -> list[np.ndarray]:
        features = load_profiles(indices)
        errors = sigmoid(features @ weights) - (bits[indices] > 0)
        return [features.T @ errors / len(indices) + 1e-5 * weights]

    optimize_adam(
        [weights], compute_gradients, len(bits), steps=150 + len(bits) // 25, rate=0.1
    )
    return weights.astype(np.float64)


def _compute_bit_reliability(
    load_profiles: _ProfileLoader,
    label_ids: np.ndarray,
    code: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute each bit's accuracy for each language, normalized to sum to one per language."""
    correct_counts = np.ones_like(code)
    for start in range(0, len(label_ids), BATCH_ROWS):
        batch = slice(start, start + BATCH_ROWS)
        logits = load_profiles(batch) @ weights
        np.add.at(correct_counts, label_ids[batch], logits * code[label_ids[batch]] > 0)
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
