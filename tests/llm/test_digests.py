"""Tests for quartile digests and their difference score."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from flightmart.llm.digests import (
    BUCKETS,
    MAX_DIFFERENCE,
    difference,
    likeness,
    with_digest,
)
from tests.llm.corpora import collect_by_id, generate_text, make_documents_df
from tests.rows import make_df


def quartiles(digest: str) -> list[int]:
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(digest)[4:]
        for shift in (6, 4, 2, 0)
    ]


def score_pairs(spark, score_fn, pairs) -> list:
    df = make_df(
        spark,
        "doc_id long, a string, b string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    return collect_by_id(
        df.withColumn("measure", score_fn(F.col("a"), F.col("b"))), "measure"
    )


def test_long_text_buckets_are_evenly_distributed_across_quartiles(spark):
    random_text = Random(0).randbytes(200_000).hex()
    [digest] = collect_by_id(
        with_digest(make_documents_df(spark, [random_text])), "fingerprint"
    )
    quartile_counts = Counter(quartiles(digest))
    assert len(quartile_counts) == 4 and all(
        abs(count - BUCKETS / 4) < 8 for count in quartile_counts.values()
    )


def test_difference_sums_bucket_penalties_and_is_bounded(spark):
    rng = Random(0)
    pairs = [
        ["00" * 4 + rng.randbytes(BUCKETS // 4).hex() for _ in "ab"] for _ in range(20)
    ]
    penalties = {0: 0, 1: 1, 2: 2, 3: 6}
    expected = [
        sum(penalties[abs(a - b)] for a, b in zip(*map(quartiles, pair)))
        for pair in pairs
    ]
    zeros = "00" * (4 + BUCKETS // 4)
    ones = "ff" * (4 + BUCKETS // 4)
    pairs += [(ones, ones), (zeros, ones), (zeros, "0902" + zeros[4:]), (zeros, None)]
    assert score_pairs(spark, difference, pairs) == [
        *expected,
        0,
        MAX_DIFFERENCE,
        65,
        None,
    ]


def test_similarity_decreases_as_more_text_changes(spark):
    original = generate_text("en", 400, 0)
    replacement = generate_text("fr", 400, 0)
    edited_texts = [
        original[: len(original) - n] + replacement[:n]
        for n in (0, 1, 100, 600, len(original))
    ]
    digests_df = with_digest(make_documents_df(spark, [*edited_texts, None, ""]))
    *digests, null_digest, empty_digest = collect_by_id(digests_df, "fingerprint")
    scores = score_pairs(spark, likeness, [(digests[0], digest) for digest in digests])
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[-1] < 0.4
    )
    assert null_digest == empty_digest
