"""Tests that mixture sampling rates meet domain targets, including for multi-domain documents."""

from collections import Counter

import pytest

from flightmart.llm import mixing
from tests.llm.corpora import collect_by_id, make_documents_df
from tests.rows import make_df

LABELLED_TEXTS = [("a", "first"), ("b", "second"), ("c", "third"), ("d", None)]


def build_mixture_plan(spark, texts, targets, **options):
    model = mixing.fit_domain_model(
        make_df(spark, "text string, label string", LABELLED_TEXTS), list(targets)
    )
    return mixing.plan_mixture(
        make_documents_df(spark, texts), model, targets, **options
    )


def sum_expected_tokens(rows) -> dict[str, float]:
    totals = Counter()
    for row in rows:
        totals.update(
            {domain: p * row.rate * row.n_tokens for domain, p in row.posterior.items()}
        )
    return dict(totals)


def test_per_document_rates_meet_targets_with_soft_domain_membership(spark):
    texts = [
        " ".join("a" * n + "b" * (100 - n)) for n in (48, 49, 50, 51, 51, 52, 52, 53)
    ]
    rows = (
        build_mixture_plan(spark, texts, {"first": 1, "second": 3}, max_rate=10)
        .orderBy("doc_id")
        .collect()
    )
    assert all(0.05 < row.posterior["first"] < 0.95 for row in rows)
    expected = {"first": 200, "second": 600, mixing.OTHER_DOMAIN: 0}
    assert sum_expected_tokens(rows) == pytest.approx(expected, abs=1)
    rates = [row.rate for row in rows]
    assert rates == sorted(rates, reverse=True) and rates[-1] == 0
    assert rows[2].domain == "first"


def test_unreachable_target_is_capped_at_max_rate_and_other_domains_keep_their_share(
    spark, caplog
):
    texts = [" ".join(word * 100) for word in "aaaaaaabcc"]
    plan_df = build_mixture_plan(
        spark, texts, {"first": 1, "second": 1, "absent": 5}, max_rate=2
    )
    assert collect_by_id(plan_df, "rate") == pytest.approx(
        [4 / 7] * 7 + [2, 1, 1], abs=1e-3
    )
    assert caplog.messages == ["The domain second gets 200 tokens instead of 400."]


def test_sampled_counts_match_sampling_rates(spark):
    texts = [" ".join(word * 20) for word in "a" * 1800 + "b" * 200]
    sampled_rows = mixing.sample_mixture(
        build_mixture_plan(spark, texts, {"first": 3, "second": 1})
    ).collect()
    domain_counts = Counter(row.domain for row in sampled_rows)
    assert domain_counts == pytest.approx({"first": 1500, "second": 500}, rel=0.05)
    assert len({(row.doc_id, row.copy) for row in sampled_rows}) == len(sampled_rows)


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        build_mixture_plan(spark, [], {"first": -1})


def test_mixture_rates_meet_target_weights(spark, tiny_dir):
    rows = mixing.mixture_rates(spark, tiny_dir).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, weight in mixing.TARGET_WEIGHTS.items():
        domain_tokens = sum(
            row[f"p_{domain}"] * row.rate * row.n_tokens for row in rows
        )
        assert domain_tokens == pytest.approx(weight * total_tokens, rel=1e-3)
