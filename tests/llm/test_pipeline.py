"""Test the corpus pipeline end to end. The email address in the test data is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightmart.llm import byte_bpe
from flightmart.llm.corpus import resolve_tokenizer_path
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_multilingual_rows,
    generate_text,
)
from tests.rows import make_df

DOC_COUNTS_BY_LANGUAGE = {"en": 120, "de": 30, "fr": 30, "es": 20}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rows = [
        (doc_id, f"{text} jo@example.org", *rest)
        for doc_id, text, *rest in generate_multilingual_rows(DOC_COUNTS_BY_LANGUAGE)
    ]
    rows += [
        (1000 + doc_id, text.replace("e", "E"), *rest)
        for doc_id, text, *rest in rows[::5]
    ]
    rows += [(2000, None, "en", "web", 0), (2001, "1 2 3", "en", "web", 5)]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    make_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    return data_dir


def test_pipeline_applies_all_stages(spark, corpus_dir):
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(byte_bpe.RANKS_FILE))
    rows = byte_bpe.decode_documents(
        corpus_pipeline.run(spark, corpus_dir), ranks
    ).collect()
    assert max(row.doc_id for row in rows) < 1000
    assert len({row.doc_id for row in rows}) == len(rows) == pytest.approx(120, abs=20)
    assert sum(row.lang == "en" for row in rows) / len(rows) == pytest.approx(
        0.45, abs=0.1
    )
    [email] = {bytes(row.decoded).split()[-1] for row in rows}
    assert email != b"jo@example.org" and all(row.round_trip for row in rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    rows = [(100 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, generate_text("de", 50_000, 0), None, None, None),
        *generate_multilingual_rows({"fr": 3}) * 2,
    ]
    conflicting_columns = dict.fromkeys(
        ["ambiguous", "spans", "copies", "ids"], F.lit("x")
    )
    docs = make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(conflicting_columns)
    result_df = stage(spark, docs, corpus_dir)
    assert name == "byte_bpe" or result_df.dtypes == docs.dtypes[:5]
    output_count = len(result_df.collect())
    preserves_row_count = name in ("pii_surrogates", "mixing", "byte_bpe")
    assert (
        output_count == len(rows)
        if preserves_row_count
        else 0 < output_count < len(rows)
    )
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []


@pytest.mark.parametrize("english, labelled", [(90, True), (200, True), (90, False)])
def test_mixing_downsamples_only_overrepresented_languages(
    spark, corpus_dir, english, labelled
):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        generate_multilingual_rows({"de": 40, "fr": 40, "es": 30, "en": english}),
    )
    docs = docs.withColumn("lang", F.when(F.lit(labelled), F.col("lang")))
    sampled_ids = collect_by_id(
        corpus_pipeline.mix_to_targets(spark, docs, corpus_dir), "doc_id"
    )
    assert sampled_ids[:110] == list(range(110))
    assert (
        len(set(sampled_ids))
        == len(sampled_ids)
        == pytest.approx(200, abs=20 if english > 90 else 0)
    )


def test_imputes_missing_language(spark, corpus_dir):
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [(1, generate_text("es", 20, 5), None, "web", 1)]
    )
    assert collect_by_id(
        corpus_pipeline.keep_known_languages(spark, docs, corpus_dir), "lang"
    ) == ["es"]
