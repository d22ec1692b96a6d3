"""Tests for the language, quality and toxicity models: brute-force checks and holdout accuracy."""

from functools import cache
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmart.llm import language, quality_model, toxicity
from flightmart.llm.corpus import read_documents, read_labels
from flightmart.llm.fuzzy_lexicon import FuzzyLexicon, max_edit_distance
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_by_id,
    generate_multilingual_rows,
    generate_text,
    generate_random_strings,
    make_documents_df,
)
from tests.rows import make_df

LABEL_SCHEMA = "doc_id long, label int"


def compute_holdout_accuracy(predictions, labels, is_correct_expr: str) -> float:
    holdout_df = predictions.filter("held_out").join(labels, "doc_id")
    return holdout_df.agg(F.avg(F.expr(is_correct_expr).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (6, 16), (40, 32), (200, 128)]
)
def test_codewords_have_expected_min_hamming_distance(languages, distance):
    codewords = language.build_codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) == distance


def test_decoding_corrects_single_bit_errors():
    codewords = language.build_codewords(4)
    model = language.LanguageModel(
        list("abcd"), codewords, np.zeros(0), np.full(codewords.shape, 1 / 7)
    )
    for error_mask in np.eye(7):
        assert model.decode(3 * codewords * (1 - 2 * error_mask)).argmax(
            axis=1
        ).tolist() == [0, 1, 2, 3]


def test_identifies_known_languages_and_flags_unknown_as_ambiguous(spark):
    rows = generate_multilingual_rows(dict.fromkeys(SYLLABLES, 25))
    model = language.fit_language_model(make_df(spark, DOCUMENT_SCHEMA, rows))
    unseen_texts = [generate_text(lang, 8, 999) for lang in SYLLABLES]
    mostly_french = f"{generate_text('de', 2000, 1)} {generate_text('fr', 20_000, 1)}"
    texts = [
        *unseen_texts,
        mostly_french,
        None,
        "",
        "12 ... 34",
        "Совсем другой язык здесь",
    ]
    predictions = language.identify_languages(make_documents_df(spark, texts), model)
    *results, unknown_lang_result = collect_by_id(predictions, "lang_pred", "ambiguous")
    assert (
        results == [(lang, False) for lang in (*SYLLABLES, "fr")] + [("und", True)] * 3
    )
    assert unknown_lang_result[0] in SYLLABLES and unknown_lang_result[1]


@pytest.mark.parametrize(
    "sizes, expected", [({"de": 3}, ("de", 1.0)), ({}, ("und", 0.0))]
)
def test_language_model_handles_monolingual_or_empty_training_data(
    spark, sizes, expected
):
    model = language.fit_language_model(
        make_df(spark, DOCUMENT_SCHEMA, generate_multilingual_rows(sizes))
    )
    predictions = language.identify_languages(make_documents_df(spark, ["word"]), model)
    assert collect_by_id(predictions, "lang_pred", "score") == [expected]


def test_language_holdout_accuracy(spark, sample_dir):
    predictions = language.language_id(spark, sample_dir)
    labels = read_documents(spark, sample_dir)
    assert compute_holdout_accuracy(predictions, labels, "lang_pred = lang") >= 0.98


def test_factorisation_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(0)
    parameters = [rng.normal(size=shape) for shape in (1, 6, (6, 3))]
    model = quality_model.FactorisationMachine(*parameters)
    x = rng.normal(size=6)
    pairwise_sum = sum(a @ b for a, b in combinations(x[:, None] * model.factors, 2))
    base_logits = model.logits(x[None])
    assert base_logits == pytest.approx(model.bias + model.weights @ x + pairwise_sum)
    gradient = model.gradients(x[None], np.ones(1))[2][4, 1]
    model.factors[4, 1] += 1e-6
    assert (model.logits(x[None]) - base_logits) / 1e-6 == pytest.approx(
        gradient, rel=1e-4
    )


def test_factorisation_machine_learns_nonlinear_interaction(spark):
    cases = [(lang, source) for lang in ("en", "de") for source in ("a", "b")] * 100
    rows = [
        (i, generate_text(lang, 30, i), None, source, 0)
        for i, (lang, source) in enumerate(cases)
    ]
    expected = [(lang == "en") == (source == "a") for lang, source in cases]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows)
    labels = make_df(spark, LABEL_SCHEMA, list(enumerate(map(int, expected[:300]))))
    scored_df = quality_model.score_quality(
        docs, quality_model.fit_quality_model(docs, labels, ["source"])
    )
    assert [score > 0.5 for score in collect_by_id(scored_df, "score")][
        300:
    ] == expected[300:]


def test_quality_holdout_accuracy(spark, sample_dir):
    predictions = quality_model.quality_scores(spark, sample_dir)
    labels = read_labels(spark, sample_dir, "quality")
    assert compute_holdout_accuracy(predictions, labels, "predicted = label") >= 0.95


def test_fuzzy_lexicon_matches_brute_force_edit_distance():
    @cache
    def edit_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        costs = [1 + edit_distance(a[1:], b), 1 + edit_distance(a, b[1:])]
        costs.append((a[0] != b[0]) + edit_distance(a[1:], b[1:]))
        if len(a) > 1 and a[:2] == b[1::-1]:
            costs.append(1 + edit_distance(a[2:], b[2:]))
        return min(costs)

    terms = ["abc", "abcab", "abcba", "abcabcabca", "bacbac", "cccccaaaaa"]
    lexicon, match_count = FuzzyLexicon(terms), 0
    for word in generate_random_strings("aaabbbcccx", 20_000, longest=13):
        candidates = [
            (edit_distance(word[1:], term[1:]), term)
            for term in terms
            if term[0] == word[:1]
        ]
        expected = min(
            (c for c in candidates if c[0] <= max_edit_distance(c[1])), default=None
        )
        assert lexicon.match(word) == expected, word
        match_count += expected is not None
    assert match_count > 200


def test_fuzzy_lexicon_matches_stems_and_obfuscated_spellings():
    lexicon = FuzzyLexicon(["grob*", "moron"])
    matches = map(lexicon.match, ["grob", "grobnik", "gro", "m0r0n", "m*ron", "boron"])
    assert list(matches) == [
        (0, "grob*"),
        (0, "grob*"),
        None,
        (0, "moron"),
        (1, "moron"),
        None,
    ]


def test_toxicity_flags_misspelled_insults_but_not_quotations(spark):
    # The insults are synthetic test data.
    expected = {
        "You stupid idiot, get lost.": True,
        "You stpuid id1ot, you morron.": True,
        'The report said "stupid idiot" was painted on the wall.': False,
        'A "fine" plan, you stupid idiot, a "fine" plan.': True,
        "A stupendous idea.": False,
    }
    docs = make_documents_df(spark, list(expected))
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, make_df(spark, LABEL_SCHEMA, []))
    )
    assert [score >= 0.5 for score in collect_by_id(scored_df, "score")] == list(
        expected.values()
    )


def test_learns_toxic_terms_without_flagging_similar_benign_words(spark):
    # "zarkwit" and "blorgon" are insults made up for the test.
    suffixes = ["zarkwit blorgon", "zarcwit", "", ""] * 50
    docs = make_documents_df(
        spark,
        [f"{generate_text('en', 40, i)} {suffix}" for i, suffix in enumerate(suffixes)],
    )
    labels = make_df(
        spark, LABEL_SCHEMA, [(i, int(i % 4 == 0)) for i in range(len(suffixes))]
    )
    model = toxicity.fit_toxicity_model(docs, labels)
    unseen_texts = [
        f"{generate_text('en', 40, 999)} {suffix}"
        for suffix in ("zarkwit blrogon", "zarcwit zarcwit", "")
    ]
    scores = collect_by_id(
        toxicity.score_toxicity(make_documents_df(spark, unseen_texts), model), "score"
    )
    assert scores[0] >= 0.5 > scores[1] == scores[2]


def test_learns_weaker_cooccurring_terms_but_not_from_near_duplicates(spark):
    # The insults and the near-duplicate texts are synthetic test data.
    suffixes = ["zarkwit blorgon snivlet", "zarkwit blorgon", *[""] * 6] * 25
    texts = [
        f"{generate_text('en', 40, i)} {suffix}" for i, suffix in enumerate(suffixes)
    ]
    template_words = generate_text("fr", 30, 0).split()
    texts += [
        " ".join([*template_words[:i], "zarkwit blorgon", *template_words[i + 1 :]])
        for i in range(30)
    ]
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(i, int("zarkwit" in text)) for i, text in enumerate(texts)],
    )
    model = toxicity.fit_toxicity_model(make_documents_df(spark, texts), labels)
    unseen_docs = make_documents_df(
        spark, ["zarkwit blorgon snivlet snivelling", " ".join(template_words)]
    )
    hits = collect_by_id(toxicity.score_toxicity(unseen_docs, model), "hits")
    assert hits == [["zarkwit", "blorgon", "snivlet"], []]


def test_toxicity_holdout_accuracy(spark, sample_dir):
    predictions = toxicity.toxicity_scores(spark, sample_dir)
    labels = read_labels(spark, sample_dir, "toxic")
    assert compute_holdout_accuracy(predictions, labels, "predicted = label") >= 0.95
