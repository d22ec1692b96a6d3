"""Heuristic quality rules: a table of thresholds compiled into one projection.

The metrics follow published web text filters (Rae et al., 2021). They use only built-in row-level
expressions, so no UDF or shuffle is needed.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.corpus import (
    WORD_PATTERN,
    read_documents,
    sanitize_text,
    with_struct_fields,
    split_words,
)


class QualityRule(NamedTuple):
    """Inclusive bounds on the ``count`` metric, or on its ratio to the ``per`` metric if set."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("exclamations", "n_exclamations", "n_words", most=0.3),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("short_lines", "n_words", "n_lines", least=3),
)

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts that rules can reference, the ``failed_rules`` names and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_exclamations``, ``n_stop_words``
    (lowercase or capitalised), ``n_lines`` (containing a word), ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_repeat_words`` (words in a repeated trigram). All are 0 for null or blank
    text. Thresholds are inclusive, and a ratio with a zero denominator passes.
    See the package docs for long texts, duplicate rows, extra columns and empty input.
    """

    def evaluate_rules(counts: Column) -> Column:
        names = [F.when(_fails_rule(rule, counts), rule.name) for rule in rules]
        failed = F.array_compact(F.array(*names).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    counts = _let(sanitize_text(), lambda text: _compute_text_counts(text, stop_words))
    return with_struct_fields(docs, _let(counts, evaluate_rules))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document and report which rules fail."""
    evaluated = apply_rules(read_documents(spark, data_dir))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), body)[0]


def _fails_rule(rule: QualityRule, counts: Column) -> Column:
    value = F.try_divide(counts[rule.count], counts[rule.per] if rule.per else F.lit(1))
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_forms = sorted({*stop_words, *(word.capitalize() for word in stop_words)})

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_exclamations": F.regexp_count(text, F.lit("!")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        split_words(text),
        lambda words: _let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams in O(n log n), by sorting to make duplicates adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(phrase.alias("phrase"), start.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(trigrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (trigram["phrase"] == prev_phrase) | (
                trigram["phrase"] == next_phrase
            )

        starts = F.filter(trigrams, is_repeated)["at"]
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    return _let(F.sort_array(trigrams), count_covered_words)


# DuckDB SQL equivalent of ``quality_rules``.
QUALITY_RULES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
          FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id),
by_word AS (
    SELECT doc_id, sum(length(word)) AS chars,
           count_if(lower(word[1]) || word[2:] IN {tuple(sorted(STOP_WORDS))}) AS stops
    FROM placed GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars, stops,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '!')) AS n_exclamations,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_word USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 10 * n_exclamations > 3 * n_words THEN 'exclamations' END,
        CASE WHEN 25 * stops < n_words THEN 'few_stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN n_words < 3 * n_lines THEN 'short_lines' END) AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""
