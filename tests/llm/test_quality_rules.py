"""Test quality rule counts and thresholds against hand-computed values and reference SQL."""

import re

import duckdb
import pytest

from flightmart.llm.quality_rules import (
    QUALITY_RULES_SQL,
    QualityRule,
    apply_rules,
    quality_rules,
)
from tests.compare import assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_random_strings,
    make_documents_df,
)


def test_counts_match_hand_computed_values(spark):
    [row] = apply_rules(
        make_documents_df(spark, ["The b c #x|\n \n \nb c #x| é!\nThe b c #x|"])
    ).collect()
    assert row[2:10] == (12, 23, 6, 1, 2, 3, 1, 11)


def test_rules_pass_at_threshold_and_on_zero_denominator(spark):
    rules = [
        QualityRule("long", "n_words", most=4),
        QualityRule("signs", "n_symbols", "n_words", most=0.5),
    ]
    result_df = apply_rules(
        make_documents_df(spark, ["a# b# c d", "a# b# c# d", "# # # # #", None]), rules
    )
    expected = [([], True), (["signs"], False), (["long", "signs"], False), ([], True)]
    assert collect_by_id(result_df, "failed_rules", "kept") == expected


@pytest.mark.parametrize("odd", [False, True])
def test_results_match_reference_sql(spark, tiny_dir, tmp_path, odd):
    path = f"{tiny_dir}/documents.parquet"
    if odd:
        samples = [
            *EDGE_CASE_TEXTS,
            *generate_random_strings(
                [*"ab#! \n\t", " the ", " The "], 500, longest=150
            ),
        ]
        make_documents_df(spark, samples).write.parquet(f"{tmp_path}/documents.parquet")
        path = f"{tmp_path}/documents.parquet/*.parquet"
    with duckdb.connect() as connection:
        connection.read_parquet(path).to_view("documents")
        expected = connection.sql(QUALITY_RULES_SQL).to_arrow_table()
    assert_tables_equal(
        quality_rules(spark, str(tmp_path) if odd else tiny_dir), expected
    )


def test_filtered_plan_has_no_shuffle_or_duplicate_rule_evaluation(
    spark, tiny_dir, capsys
):
    apply_rules(spark.read.parquet(f"{tiny_dir}/documents.parquet")).filter(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Exchange|Python|Join", plan) and plan.count("sort_array(") == 1
    )
