"""Test every operator against nulls, duplicates, column name conflicts and empty input."""

from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from flightmart.llm import (
    byte_bpe,
    digests,
    language,
    mixing,
    pii,
    quality_model,
    quality_rules,
    simhash,
    token_counts,
    toxicity,
)
from flightmart.llm.corpus import resolve_tokenizer_path, sample_training_documents
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_multilingual_rows,
    generate_text,
)
from tests.rows import make_df

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """Score label weight count row rate copies fingerprint identity _identity _fields _plan
    ids offsets spans n_words n_tokens kept hits metadata pattern number word""".split()


def make_labels_df(docs):
    return docs.select("doc_id", F.nullif(F.col("doc_id") % 3, F.lit(2)).alias("label"))


def mix(docs):
    model = mixing.fit_domain_model(
        mixing.sample_labelled_documents(docs, "lang"), ["en", "de"]
    )
    return mixing.plan_mixture(docs, model, {"en": 1, "de": 1})


@cache
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_path(byte_bpe.RANKS_FILE))


# Operators, keyed by an output column that must be non-null for every row.
OPERATORS = {
    "rate": mix,
    "lang_pred": lambda docs: language.identify_languages(
        docs, language.fit_language_model(docs)
    ),
    "n_tokens": lambda docs: token_counts.count_tokens(
        docs, resolve_tokenizer_path("piece_bpe_32k.model")
    ),
    "component_id": simhash.near_duplicate_groups,
    "decoded": lambda docs: byte_bpe.decode_documents(
        byte_bpe.encode_documents(docs, ranks()), ranks()
    ),
    "score": lambda docs: quality_model.score_quality(
        docs,
        quality_model.fit_quality_model(
            docs, make_labels_df(docs), ["n_chars", "source"]
        ),
    ),
    "fingerprint": digests.with_digest,
    "kept": quality_rules.apply_rules,
    "abuse": lambda docs: toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, make_labels_df(docs))
    ),
    "spans": lambda docs: pii.replace_pii(docs, "key"),
}


@pytest.mark.parametrize("column", OPERATORS)
def test_edge_case_results_are_non_null_and_consistent_across_duplicates(spark, column):
    rows = generate_multilingual_rows({"en": 6, "de": 4})
    rows += [
        (100 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(200, generate_text("en", 60_000, 0) + " 10.1.2.3", "en", "web", -1)]
    rows += [(None, *rows[0][1:]), rows[1], rows[1], rows[10]]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b"], F.lit("x"))
    )

    result_df = OPERATORS[column](docs)
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    actual = result_df.select("doc_id", F.md5(F.col(column).cast("string"))).collect()
    assert Counter(doc_id for doc_id, _ in actual) == Counter(row[0] for row in rows)
    assert all(value is not None for _, value in actual)
    assert len(set(actual)) == len(set(rows))
    assert "text" not in result_df.columns or {"a.b", "label", "row"} <= set(
        result_df.columns
    )


@pytest.mark.parametrize("column", OPERATORS)
def test_empty_input_returns_empty_output(spark, column):
    assert (
        OPERATORS[column](make_df(spark, DOCUMENT_SCHEMA, [])).select(column).collect()
        == []
    )


def test_training_sample_is_bounded_stratified_and_independent_of_partitioning(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text")
    )
    skewed_labels_df = docs.select("doc_id", (F.col("doc_id") < 30).alias("label"))
    sample = sample_training_documents(
        docs.union(docs), skewed_labels_df, 100
    ).collect()
    assert Counter((row.label, row.weight) for row in sample) == {
        (True, 1): 30,
        (False, 59.4): 50,
    }
    assert sorted(
        sample_training_documents(docs, skewed_labels_df.repartition(5), 100).collect()
    ) == sorted(sample)
