"""Pseudonymize PII and secrets using only built-in DataFrame functions.

Texts without a PII mention pass through without a shuffle. The rest are split at their mentions,
each distinct entity in the corpus is assigned a surrogate, and the texts are reassembled.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.llm.corpus import read_documents, unique_column_name
from flightmart.llm.entities import (
    canonicalize,
    has_mentions,
    mention_pattern,
    parse_mention,
)
from flightmart.llm.surrogates import assign_surrogates, format_surrogate
from flightmart.operators.joins import find_hot_keys, lookup
from flightmart.operators.parallelism import pushdown_barrier
from flightmart.scratch import materialize

SECRET_KEY_CONF = "spark.flightmart.surrogates.secret"

_log = logging.getLogger(__name__)


def get_secret_key(spark: SparkSession) -> str:
    """Read the key from ``SECRET_KEY_CONF``. The empty default is only suitable for testing."""
    if not (key := spark.conf.get(SECRET_KEY_CONF, "")):
        _log.warning(
            "%s is not set, so anyone can test guesses at the real values.",
            SECRET_KEY_CONF,
        )
    return key


def replace_pii(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace names, addresses, numbers and secrets in ``text`` with surrogates, and add ``spans``.

    Each entity maps to one unique surrogate, regardless of where it appears or how it is formatted.
    A span holds the ``kind``, the ``surrogate`` and its ``start`` (a zero-based code point offset
    into the new text), but none of the original value. If patterns tie, the first listed is used.

    Null texts stay null and, like all texts without a mention, have no spans. See the package docs
    for long texts, duplicate rows, extra columns and empty input. Raw PII is written to scratch
    storage, and values derived from the key appear in query plans: restrict access to both.
    """
    docs = docs.drop("spans").withColumn("text", F.col("text").cast("string"))
    text = F.col("text")
    flag_col = unique_column_name(docs, "_has_mentions")
    flagged = docs.withColumn(flag_col, pushdown_barrier(has_mentions(text)))
    split_docs = materialize(
        flagged.filter(flag_col)
        .drop(flag_col)
        .select(F.struct("*").withField("text", F.lit("")).alias("row"), "text")
        .withColumn("pattern", pushdown_barrier(mention_pattern(text)))
        .select(
            F.monotonically_increasing_id().alias("number"),
            "row",
            F.split(text, F.col("pattern")).alias("gaps"),
            F.regexp_extract_all(text, F.col("pattern"), 0).alias("mentions"),
        )
    )
    segments = F.zip_with(
        "gaps", "changes", lambda gap, change: F.concat_ws("", gap, change["mention"])
    )
    row = F.col("row").withField("text", F.array_join(segments, ""))
    replaced = (
        split_docs.join(_build_replacements(split_docs, secret_key), "number")
        .select(row.alias("row"), F.col("changes.span").alias("spans"))
        .select("row.*", "spans")
    )
    empty_spans = F.array().cast(replaced.schema["spans"].dataType)
    return (
        flagged.filter(~F.col(flag_col))
        .drop(flag_col)
        .withColumn("spans", empty_spans)
        .union(replaced)
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and secrets in every document with consistent surrogates."""
    replaced = replace_pii(read_documents(spark, data_dir), get_secret_key(spark))
    return replaced.select(
        "doc_id", "text", F.size("spans").alias("n_entities"), "spans"
    )


def _build_replacements(split_docs: DataFrame, secret_key: str) -> DataFrame:
    """Collect the replacement mentions and their spans, in text order, per row ID (``number``)."""
    matches = F.arrays_zip(
        F.transform("gaps", lambda gap: F.length(gap)).alias("gap"), "mentions"
    )
    mentions = materialize(
        split_docs.select("number", F.posexplode(matches).alias("place", "found"))
        .select(
            "number", "place", "found.gap", F.col("found.mentions").alias("mention")
        )
        .dropna(subset="mention")
        .select("*", F.inline(F.array(parse_mention(F.col("mention")))))
        .withColumn("written", F.substr("mention", F.length("lead") + 1))
        .withColumn("value", canonicalize(F.col("kind"), F.col("written")))
        .drop("mention")
    )
    entity_keys = ["kind", "value"]
    surrogates = assign_surrogates(mentions.select(entity_keys).distinct(), secret_key)
    running_window = Window.partitionBy("number").orderBy("place")
    end_offset = F.sum(F.col("gap") + F.length("lead") + F.length("surrogate")).over(
        running_window
    )
    span = F.struct("kind", "start", "surrogate").alias("span")
    replacement = F.struct(
        "place", F.concat("lead", "surrogate").alias("mention"), span
    )
    return (
        lookup(
            mentions, surrogates, entity_keys, hot=find_hot_keys(mentions, entity_keys)
        )
        .withColumn(
            "surrogate",
            format_surrogate(F.col("written"), F.col("kind"), F.col("surrogate")),
        )
        .withColumn("start", end_offset - F.length("surrogate"))
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(replacement)).alias("changes"))
    )
