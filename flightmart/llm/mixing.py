"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives every document a posterior over the
domains. A document of t tokens that is sampled at rate r adds r * t * posterior to each domain's
expected tokens. Projected gradient descent fits the rates so that these totals meet the targets in
the least-squares sense. Rates stay in a distributed table, and a step collects one sum per domain.

Only built-in DataFrame functions run on the executors.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.corpus import (
    document_key,
    read_documents,
    sample_training_documents,
    uniform,
    unique_column_name,
    with_struct_fields,
    split_words,
)
from flightmart.scratch import materialize

# Fallback domain for labels that have no target weight.
OTHER_DOMAIN = "(other)"
TARGET_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
MAX_TRAINING_DOCUMENTS = 8000
MAX_SAMPLING_RATE = 4.0

# The classifier is broadcast, so its weight count is capped regardless of the number of domains.
_WEIGHTS, _MAX_BUCKETS = 2**20, 2**16
_MAX_STEPS, _TOLERANCE = 60, 1e-4
_STEPS_PER_CHECKPOINT = 10
# Log a warning if a domain misses its target by more than this fraction of the mixture.
_TARGET_TOLERANCE = 0.01

_log = logging.getLogger(__name__)


class DomainModel(NamedTuple):
    """Naive Bayes model: a row per word ``bucket``, with log-likelihoods in ``domain_<i>``."""

    domains: list[str]
    buckets: int
    table: DataFrame


def sample_labelled_documents(
    docs: DataFrame, column: str, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> DataFrame:
    """Sample at most ``max_documents`` for ``fit_domain_model``, using ``column`` as the label."""
    labels = docs.select("doc_id", F.col(column).cast("string").alias("label"))
    return sample_training_documents(
        docs.select("doc_id", "text"), labels, max_documents
    )


def fit_domain_model(labelled_docs: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Train a classifier for ``domains`` on a table of ``text`` and ``label``.

    All other labels map to ``OTHER_DOMAIN``. Null labels are ignored, and domains with no training
    words are dropped. If there are no training words at all, every document is ``OTHER_DOMAIN``.
    """
    names = [*domains, OTHER_DOMAIN]
    num_buckets = min(_MAX_BUCKETS, _WEIGHTS // len(names))
    label = F.when(F.col("label").isin(list(domains)), F.col("label")).otherwise(
        OTHER_DOMAIN
    )
    counts = materialize(
        labelled_docs.dropna(subset="label")
        .withColumn("label", label)
        .select("label", F.explode(split_words(F.col("text"))).alias("word"))
        .groupBy(_word_bucket(num_buckets))
        .agg(
            *[
                F.count_if(F.col("label") == name).alias(f"n_{i}")
                for i, name in enumerate(names)
            ]
        )
    )
    totals = counts.agg(*[F.sum(f"n_{i}") for i in range(len(names))]).first()
    seen = [i for i, total in enumerate(totals) if total] or [len(domains)]
    freqs = [F.col(f"n_{i}") / (totals[i] or 1) for i in seen]
    # Smooth towards the cross-domain mean so that small and large domains are treated equally.
    log_probs = [
        F.log(0.95 * freq + 0.05 * _row_sum(freqs) / len(seen)) for freq in freqs
    ]
    columns = [log_prob.alias(f"domain_{i}") for i, log_prob in enumerate(log_probs)]
    return DomainModel(
        [names[i] for i in seen], num_buckets, counts.select("bucket", *columns)
    )


def plan_mixture(
    docs: DataFrame,
    model: DomainModel,
    target_weights: Mapping[str, float],
    volume: float | None = 1.0,
    max_rate: float = MAX_SAMPLING_RATE,
) -> DataFrame:
    """Add ``n_tokens`` (words), ``posterior``, the most likely ``domain``, ``rate`` and ``copies``.

    The mixture has ``volume`` times the tokens of the corpus. Domains without a target keep their
    current share, and the others split the rest by weight. Rates range from 0 to ``max_rate``;
    unreachable targets are approximated as closely as possible, and a warning is logged.
    ``copies`` is the rate rounded up or down based on a hash of the document. If ``volume`` is
    None, the largest volume that the scarcest domain can supply at ``max_rate`` is used.

    Null or blank text has no tokens and a uniform posterior, and ties go to the first domain.
    Duplicate rows are all counted and get the same result. See the package docs for the handling
    of long texts, other columns and empty tables.
    """
    if min([volume or 0, max_rate, *target_weights.values()]) < 0:
        raise ValueError(
            "Weights, the volume and the greatest rate must not be negative."
        )
    posteriors = materialize(_compute_posteriors(docs, model))
    corpus_totals = _collect_sums(
        posteriors, _domain_tokens(len(model.domains), F.lit(1.0))
    )
    base_targets = _target_tokens(model.domains, corpus_totals, target_weights)
    if volume is None:
        ratios = [
            total / target
            for total, target in zip(corpus_totals, base_targets)
            if total and target
        ]
        volume = max_rate * min(ratios, default=1.0)
    target_totals = [volume * tokens for tokens in base_targets]
    rates, fitted_totals = _fit_rates(
        posteriors, corpus_totals, target_totals, min(volume, max_rate), max_rate
    )
    for name, actual, target in zip(model.domains, fitted_totals, target_totals):
        if abs(actual - target) > _TARGET_TOLERANCE * sum(target_totals):
            _log.warning(
                "The domain %s gets %.0f tokens instead of %.0f.", name, actual, target
            )

    names = F.lit(model.domains)
    rate = F.round("rate", 9)
    plan = F.struct(
        "n_tokens",
        F.map_from_arrays(names, "posterior").alias("posterior"),
        names[F.array_position("posterior", F.array_max("posterior")) - 1].alias(
            "domain"
        ),
        rate.alias("rate"),
        F.floor(rate + uniform(F.lit("mix"), "identity")).cast("int").alias("copies"),
    )
    join_key = unique_column_name(docs, "_identity")
    plan_column = unique_column_name(docs, "_plan")
    plans = rates.select(F.col("identity").alias(join_key), plan.alias(plan_column))
    planned_docs = docs.withColumn(join_key, document_key()).join(plans, join_key)
    return with_struct_fields(planned_docs, F.col(plan_column)).drop(
        join_key, plan_column
    )


def sample_mixture(planned_docs: DataFrame) -> DataFrame:
    """Replicate each row of a plan ``copies`` times, adding a zero-based ``copy`` index."""
    sampled_docs = planned_docs.filter("copies > 0")
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that rebalance the corpus to the target weights."""
    docs = read_documents(spark, data_dir)
    planned_docs = plan_mixture(
        docs,
        fit_domain_model(sample_labelled_documents(docs, "lang"), list(TARGET_WEIGHTS)),
        TARGET_WEIGHTS,
    )
    posteriors = [
        F.coalesce(F.try_element_at("posterior", F.lit(name)), F.lit(0.0)).alias(
            f"p_{name}"
        )
        for name in TARGET_WEIGHTS
    ]
    return planned_docs.select(
        "doc_id", "source", "n_tokens", "domain", *posteriors, "rate", "copies"
    )


def _word_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("word"), F.lit(num_buckets)).alias("bucket")


def _row_sum(columns: Sequence[Column]) -> Column:
    return sum(columns[1:], columns[0])


def _collect_sums(df: DataFrame, columns: Sequence[Column]) -> list[float]:
    return [
        total or 0.0 for total in df.agg(*[F.sum(column) for column in columns]).first()
    ]


def _domain_tokens(num_domains: int, rate: Column) -> list[Column]:
    return [F.col("mass") * rate * F.col("posterior")[i] for i in range(num_domains)]


def _compute_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Compute one posterior per ``identity``; ``mass`` is ``n_tokens`` times its input row count.

    A document's words are aggregated map-side, in the task that read it, before the shuffle.
    """
    sums = [F.sum(f"domain_{i}") for i in range(len(model.domains))]
    row_count = F.count_if(F.coalesce("place", F.lit(0)) == 0)
    token_count = F.count("word")
    # Words are highly correlated, so evidence scales only with the square root of the word count.
    logits = [
        F.coalesce(F.try_divide(total, F.sqrt(token_count * row_count)), F.lit(0.0))
        for total in sums
    ]
    odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
    total_odds = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    return (
        docs.select(document_key().alias("identity"), "text")
        .select("identity.*", "text")
        .select(
            "id",
            "hash",
            F.posexplode_outer(split_words(F.col("text"))).alias("place", "word"),
        )
        .select("*", _word_bucket(model.buckets))
        .join(F.broadcast(model.table), "bucket", "left")
        .groupBy("id", "hash")
        .agg(
            token_count.alias("mass"),
            row_count.alias("repeats"),
            F.array(*logits).alias("logits"),
        )
        .withColumn("odds", odds)
        .select(
            F.struct("id", "hash").alias("identity"),
            "mass",
            F.expr("mass DIV repeats").alias("n_tokens"),
            F.transform("odds", lambda x: x / total_odds).alias("posterior"),
        )
    )


def _target_tokens(
    domains: Sequence[str],
    corpus_totals: Sequence[float],
    target_weights: Mapping[str, float],
) -> list[float]:
    budget = sum(
        tokens for name, tokens in zip(domains, corpus_totals) if name in target_weights
    )
    total_weight = sum(target_weights.get(name, 0) for name in domains) or 1
    return [
        (
            budget * target_weights[name] / total_weight
            if name in target_weights
            else tokens
        )
        for name, tokens in zip(domains, corpus_totals)
    ]


def _fit_rates(
    posteriors: DataFrame,
    corpus_totals: list[float],
    target_totals: list[float],
    initial_rate: float,
    max_rate: float,
) -> tuple[DataFrame, list[float]]:
    """Return ``posteriors`` with a fitted ``rate``, and the resulting token total per domain.

    Minimises the sum over domains of (total - target)^2 / corpus total. Each document's gradient is
    divided by its token count, so a step size of 1 never overshoots. Larger step sizes are tried
    using the method of Barzilai and Borwein (1988), with backtracking if the loss increases.
    """
    scale = [max(tokens, 1.0) for tokens in corpus_totals]

    def squared_distance(left: Sequence[float], right: Sequence[float]) -> float:
        return sum((a - b) ** 2 / tokens for a, b, tokens in zip(left, right, scale))

    rate, totals, step_size = (
        F.lit(float(initial_rate)),
        [initial_rate * tokens for tokens in corpus_totals],
        1.0,
    )
    loss_threshold = _TOLERANCE**2 * sum(target_totals)
    for step in range(1, _MAX_STEPS + 1):
        if (loss := squared_distance(totals, target_totals)) <= loss_threshold:
            break
        residuals = [
            (actual - target) / tokens
            for actual, target, tokens in zip(totals, target_totals, scale)
        ]
        gradient = _row_sum(
            [F.col("posterior")[i] * residual for i, residual in enumerate(residuals)]
        )
        new_rate = F.least(
            F.greatest(rate - step_size * gradient, F.lit(0.0)), F.lit(float(max_rate))
        )
        squared_delta = F.col("mass") * F.pow(F.col("moved") - F.col("rate"), 2)
        trial_df = posteriors.withColumns({"rate": rate, "moved": new_rate})
        *new_totals, squared_norm = _collect_sums(
            trial_df,
            [*_domain_tokens(len(corpus_totals), F.col("moved")), squared_delta],
        )
        if squared_distance(new_totals, target_totals) > loss and step_size > 1:
            step_size = max(1.0, step_size / 4)
            continue
        stalled = math.isclose(
            squared_distance(new_totals, target_totals), loss, rel_tol=1e-6
        )
        step_size = min(
            max(1.0, squared_norm / max(squared_distance(new_totals, totals), 1e-12)),
            1e6,
        )
        rate, totals = new_rate, new_totals
        if stalled:
            break
        if step % _STEPS_PER_CHECKPOINT == 0:
            posteriors = materialize(posteriors.withColumn("rate", rate))
            rate = F.col("rate")
    return posteriors.withColumn("rate", rate), totals
