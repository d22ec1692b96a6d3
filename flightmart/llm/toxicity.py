"""Toxicity scoring based on fuzzy lexicon matching, with each match weighted by its context.

The lexicon combines a few seed terms with discriminative words and stems learned from toxic
training documents. A context window splits each match's weight between abuse and quotation.
A logistic regression maps the two per-document totals to a score.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flightmart.llm.batches import batch_udf
from flightmart.llm.corpus import (
    in_fold,
    read_documents,
    read_labels,
    sample_training_documents,
    sanitize_text,
    with_struct_fields,
)
from flightmart.llm.fitting import sigmoid
from flightmart.llm.fuzzy_lexicon import STEM_WILDCARD, FuzzyLexicon
from flightmart.operators.ranking import first_per_group
from flightmart.scratch import materialize, scratch_scope

MAX_TRAINING_DOCUMENTS = 6000
TOXICITY_THRESHOLD = 0.5
# Maximum number of benign words resembling a lexicon term that a model stores.
MAX_ALLOWLIST_WORDS = 100_000

# Common insults in English, German, French and Spanish.
SEED_TERMS = frozenset("""
    asshole bastard bitch dumbass idiot imbecile loser moron scumbag stupid
    arschloch dummkopf vollidiot abruti connard salope estúpido gilipollas imbécil
    """.split())

# Context cues: reported speech or word mentions, negation, and second-person address.
_REPORTING_WORDS = frozenset(
    "called quoted said says slur term word wrote sagte wort écrit mot dijo palabra".split()
)
_NEGATION_WORDS = frozenset("never not kein nicht jamais nunca".split())
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself dein dich toi vous eres usted".split()
)
_WINDOW, _QUOTE_WINDOW = 4, 12

_LETTERS = r"[^\W_]+"
_WORD = re.compile(rf"{_LETTERS}(?:[*@$!]{{1,2}}{_LETTERS})*")
_WORD_OR_QUOTE = re.compile(rf"{_WORD.pattern}|[«»]")
_OPENING_QUOTE = re.compile(r"""(?<![^\s(\[:])["'“‘„](?=\S)""")
_CLOSING_QUOTE = re.compile(r"""["'”’“](?!\w)""")

_STEM_LENGTHS = (4, 5, 6, 7)
# Minimum log-likelihood ratio for a term, set so that almost none in a million pass by chance.
_MIN_EVIDENCE = 12
# Bigram Jaccard similarity threshold for near-duplicates, and the MinHash signature length.
_NEAR_COPY_OVERLAP, _MIN_HASHES = 0.5, 128
_WORD_CACHE_SIZE = 300_000
# Defaults without labels, in ``_build_features`` order: intercept, abuse, density, quotation.
_PRIOR_WEIGHTS = np.array([-5.0, 3.0, 1.5, 0.0])
_PREDICTION_SCHEMA = (
    "struct<score: double, abuse: double, quotation: double, hits: array<string>>"
)


class LexiconScanner:
    """Find fuzzy matches of ``terms`` (term to strength) in text, skipping ``allowlist`` words."""

    def __init__(self, terms: Mapping[str, float], allowlist: Iterable[str] = ()):
        self.terms = dict(terms)
        self._innocent = frozenset(allowlist)
        self._lexicon = FuzzyLexicon(terms)
        self._seen: set[str] = set()
        self._strength_of: dict[str, float] = {}

    def scan(self, text: str) -> tuple[float, float, int, list[str]]:
        """Return the abuse total, quotation total, word count and distinct matched words."""
        text = text.lower()
        words = _WORD.findall(text)
        hits = self._hits_among(set(words))
        abuse_weights = defaultdict(list)
        if hits:
            tokens = _WORD_OR_QUOTE.findall(
                _CLOSING_QUOTE.sub("»", _OPENING_QUOTE.sub("«", text))
            )
            for position, token in enumerate(tokens):
                if token in hits:
                    abuse_weights[token].append(_abuse_weight(tokens, position))
        abuse = quotation = 0.0
        for word, weights in abuse_weights.items():
            # Each repeat of a word counts half as much as the one before.
            for rank, weight in enumerate(sorted(weights, reverse=True)):
                abuse += hits[word] * 0.5**rank * weight
                quotation += hits[word] * 0.5**rank * (1 - weight)
        return abuse, quotation, len(words), list(abuse_weights)

    def _hits_among(self, words: set[str]) -> dict[str, float]:
        if len(self._seen) > _WORD_CACHE_SIZE:
            self._seen, self._strength_of = set(), {}
        for word in words - self._seen:
            self._seen.add(word)
            match = self._lexicon.match(word)
            if match and word not in self._innocent:
                edit_distance, term = match
                self._strength_of[word] = self.terms[term] * (1 - edit_distance / 4)
        return {
            word: self._strength_of[word] for word in self._strength_of.keys() & words
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon scanner and the regression weights that map its features to log-odds."""

    scanner: LexiconScanner
    weights: np.ndarray

    def findings(self, texts: pa.Array) -> pa.StructArray:
        """Score a batch of texts and return the fields that ``score_toxicity`` adds."""
        abuse, quotation, word_counts, hits = zip(
            *map(self.scanner.scan, texts.to_pylist())
        )
        features = np.array(list(map(_build_features, abuse, quotation, word_counts)))
        score = sigmoid(features @ self.weights).round(9)
        fields = [score, abuse, quotation, pa.array(hits, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(
            fields, ["score", "abuse", "quotation", "hits"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = SEED_TERMS,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Learn terms and weights from up to ``max_documents`` documents (``label`` 1 is toxic).

    Exact duplicates count once, and each near-duplicate cluster counts once as evidence for a
    term. Null labels and labels with no matching document are ignored. If no labels remain, the
    model falls back to the seed terms and prior weights.
    """
    with scratch_scope():
        sample = materialize(
            sample_training_documents(
                docs.select("doc_id", "text"), labels, max_documents
            )
            .groupBy(
                sanitize_text().alias("text"), (F.col("label") == 1).alias("toxic")
            )
            .agg(F.min("doc_id").alias("doc_id"), F.min("weight").alias("weight"))
        )
        tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
        words = sample.select(
            "doc_id", "toxic", F.explode(F.array_distinct(tokens)).alias("word")
        )
        words = materialize(words)
        terms = _find_discriminative_terms(
            words.join(_compute_sample_weights(sample), "doc_id")
        )
        terms |= dict.fromkeys(seed_terms, 1.0)
        scanner = LexiconScanner(terms, _build_allowlist(words, terms))

        def extract_features(texts: pa.Array) -> pa.Array:
            return pa.array(
                [_build_features(*scanner.scan(text)[:3]) for text in texts.to_pylist()]
            )

        features = batch_udf(docs.sparkSession, extract_features, "array<double>")(
            "text"
        )
        examples = sample.select(
            "doc_id", "toxic", "weight", features.alias("features")
        )
        return ToxicityModel(
            scanner, _fit_weights(examples.toArrow().sort_by("doc_id"))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), the ``abuse`` and ``quotation`` totals, and ``hits`` (matched words).

    Reads only the text column, in a single pass without a shuffle. Null and empty texts get the
    same score as any text with no matches. See the package documentation for how long texts,
    duplicate rows, extra columns and empty tables are handled.
    """
    return with_struct_fields(
        docs,
        batch_udf(docs.sparkSession, model.findings, _PREDICTION_SCHEMA)(
            sanitize_text()
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out one fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_labels(spark, data_dir, "toxic").filter(~held_out)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    hits = F.array_join("hits", " ").alias("hits")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted, hits)


def _abuse_weight(tokens: Sequence[str], position: int) -> float:
    """Weight the match at ``position`` by context, from 0 (mention only) to 1 (direct abuse)."""
    before = tokens[max(0, position - _QUOTE_WINDOW) : position]
    after = tokens[position + 1 : position + 1 + _QUOTE_WINDOW]
    last_quote = next((token for token in reversed(before) if token in "«»"), None)
    logit = 2.0
    logit -= 4.5 * (last_quote == "«" and "»" in after)
    logit -= 2.0 * (not _REPORTING_WORDS.isdisjoint(before[-_WINDOW:]))
    logit -= 1.5 * (not _NEGATION_WORDS.isdisjoint(before[-2:]))
    logit += 1.0 * (
        not _SECOND_PERSON_WORDS.isdisjoint([*before[-_WINDOW:], *after[:_WINDOW]])
    )
    return 1 / (1 + math.exp(-logit))


def _build_features(abuse: float, quotation: float, words: int) -> list[float]:
    density = 100 * abuse / (words + 10)
    return [1.0, math.log1p(abuse), math.log1p(density), math.log1p(quotation)]


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute MinHash signatures over word bigrams for estimating Jaccard similarity."""
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=_MIN_HASHES, dtype=np.uint64) | 1
    )
    signatures = []
    for text in texts.to_pylist():
        words = re.findall(_LETTERS, text.lower())
        bigrams = map(" ".join, zip(["", *words], [*words, ""]))
        hashes = np.fromiter(map(xxh64_intdigest, map(str.encode, bigrams)), np.uint64)
        chunks = np.array_split(hashes, 1 + len(hashes) // 1024)
        min_hashes = np.min(
            [np.outer(chunk, multipliers).min(axis=0) for chunk in chunks], axis=0
        )
        signatures.append(min_hashes.astype(np.int32))
    return pa.array(signatures, pa.list_(pa.int32()))


def _compute_sample_weights(sample: DataFrame) -> DataFrame:
    """Return a ``vote`` per ``doc_id``: 1/n for each of n near-duplicates with the same label.

    SimHash would miss most near-duplicates of a short text, where one changed word flips many bits.
    """
    signature_col = batch_udf(sample.sparkSession, _minhash_signatures, "array<int>")(
        "text"
    )
    table = sample.select("doc_id", "toxic", signature_col.alias("signature")).toArrow()
    signatures = (
        table["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _MIN_HASHES)
    )
    cluster_ids = np.arange(len(table))
    for i, signature in enumerate(signatures):
        match_counts = (signatures[:i] == signature).sum(axis=1, dtype=np.uint16)
        if len(
            matched_ids := cluster_ids[:i][
                match_counts >= _NEAR_COPY_OVERLAP * _MIN_HASHES
            ]
        ):
            cluster_ids[np.isin(cluster_ids, matched_ids)] = i
    group_keys = list(zip(cluster_ids.tolist(), table["toxic"].to_pylist()))
    group_sizes = Counter(group_keys)
    weights = pa.array([1 / group_sizes[key] for key in group_keys], pa.float64())
    return sample.sparkSession.createDataFrame(
        table.select([0]).append_column("vote", weights)
    )


def _find_discriminative_terms(words: DataFrame) -> dict[str, float]:
    """Return words and stems strongly overrepresented in toxic documents, with their strengths.

    Document frequencies are weighted by ``vote``. This excludes incidental words from a text with
    many near-duplicates, even if they appear only in toxic documents. Every discriminative word is
    kept. A word's best stem is added only if it has stronger evidence than the word itself, so
    ``worthless`` alone does not add ``worth*`` to the lexicon.
    """
    # Unlike doubles, decimals sum to the same total in any order.
    weight = F.col("vote").cast("decimal(13, 12)")
    doc_freqs = words.groupBy("word").agg(
        F.sum(F.when(F.col("toxic"), weight).otherwise(0)).alias("bad"),
        F.sum(F.when(~F.col("toxic"), weight).otherwise(0)).alias("good"),
    )
    doc_freqs = materialize(doc_freqs)
    sum_exprs = [F.sum(name).cast("double").alias(name) for name in ("bad", "good")]
    toxic_total, benign_total = doc_freqs.agg(*sum_exprs).first()
    if not toxic_total or not benign_total:
        return {}
    base_rate = toxic_total / (toxic_total + benign_total)
    word = F.col("word")
    stems = [
        F.when(
            F.length(word) >= length,
            F.concat(word.substr(1, length), F.lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    ]

    def explode_terms(df: DataFrame) -> DataFrame:
        return df.withColumn("term", F.explode(F.array(word, *stems))).dropna(
            subset="term"
        )

    def partial_llr(count_col: str, expected_rate: float) -> Column:
        ratio = F.col(count_col) / (expected_rate * (F.col("bad") + F.col("good")))
        return F.coalesce(F.col(count_col) * F.log(ratio), F.lit(0.0))

    toxic_rate = F.col("bad") / base_rate
    benign_rate = (F.col("good") + 0.5) / (1 - base_rate)
    candidates = (
        explode_terms(doc_freqs)
        .groupBy("term")
        .agg(*sum_exprs)
        .withColumn(
            "evidence",
            partial_llr("bad", base_rate) + partial_llr("good", 1 - base_rate),
        )
        .withColumn("strength", (toxic_rate - benign_rate) / (toxic_rate + benign_rate))
        .filter((F.col("evidence") >= _MIN_EVIDENCE) & (F.col("strength") >= 0.8))
    )
    word_terms = explode_terms(doc_freqs.filter("bad > 0").select("word")).join(
        candidates, "term"
    )
    order_by = [-F.col("evidence"), F.col("term") != word, -F.length("term")]
    best_terms = first_per_group(word_terms, ["word"], order_by, ["term", "strength"])
    whole_words = candidates.filter(~F.col("term").endswith(STEM_WILDCARD)).select(
        best_terms.columns
    )
    return dict(sorted(best_terms.union(whole_words).distinct().collect()))


def _build_allowlist(words: DataFrame, terms: Iterable[str]) -> list[str]:
    """Return inexact matches used in multiple benign documents, such as ``lower`` for ``loser``."""
    lexicon = FuzzyLexicon(terms)

    def compute_distances(batch: pa.Array) -> pa.Array:
        return pa.array([(lexicon.match(word) or [0])[0] for word in batch.to_pylist()])

    doc_freqs = words.groupBy("word").agg(
        F.count_if(~F.col("toxic")).alias("good"), F.count("*").alias("uses")
    )
    candidates = with_struct_fields(
        doc_freqs.filter("good >= 2 AND 5 * good >= uses"),
        F.struct(
            batch_udf(words.sparkSession, compute_distances, "long")("word").alias(
                "edits"
            )
        ),
    )
    allowlist = candidates.filter("edits > 0").orderBy(F.desc("good"), "word")
    return [row.word for row in allowlist.take(MAX_ALLOWLIST_WORDS)]


def _fit_weights(examples: pa.Table) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps, L2-regularised towards the prior."""
    weights = _PRIOR_WEIGHTS.copy()
    if not len(examples):
        return weights
    features = np.array(examples["features"].to_pylist())
    labels = examples["toxic"].to_numpy()
    sample_weights = (
        examples["weight"].to_numpy() / examples["weight"].to_numpy().mean()
    )
    # Labelled data rarely includes quotations, so regularise that weight much more strongly.
    l2 = np.array([0.2, 0.2, 0.2, 20.0])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        grad = features.T @ (sample_weights * (probs - labels)) + l2 * (
            weights - _PRIOR_WEIGHTS
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + np.diag(l2)
        step = np.linalg.solve(hessian, grad)
        weights -= 0.5 * step / max(1, np.abs(step).max())
    return weights
