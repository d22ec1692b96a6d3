"""Corpus pipeline: language ID, near-deduplication, PII replacement, mixing and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last return the ``documents`` schema and drop any extra input columns. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm import byte_bpe, language, mixing, pii, simhash
from flightmart.llm.corpus import read_documents, resolve_tokenizer_path
from flightmart.scratch import IterationCheckpointer

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or are ambiguous, and fill in missing ``lang``.

    The language model is trained on the labelled documents in the data directory.
    """
    model = language.fit_language_model(read_documents(spark, sf_dir))
    identified_df = language.identify_languages(docs.select(COLUMNS), model).filter(
        "NOT ambiguous"
    )
    return identified_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest id per group."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` for changed texts, keeping all rows."""
    replaced_df = pii.replace_pii(docs.select(COLUMNS), pii.get_secret_key(spark))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return replaced_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample domains above their target weight, only as far as the scarcest domain requires.

    Never upsamples, since that would undo deduplication. Keeps all rows if there are no labels.
    """
    docs = docs.select(COLUMNS)
    model = mixing.fit_domain_model(
        mixing.sample_labelled_documents(docs, "lang"), list(mixing.TARGET_WEIGHTS)
    )
    plan_df = mixing.plan_mixture(
        docs, model, mixing.TARGET_WEIGHTS, volume=None, max_rate=1.0
    )
    return mixing.sample_mixture(plan_df).select(COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` (empty for null text) and flag whether it round-trips."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(byte_bpe.RANKS_FILE))
    encoded_df = byte_bpe.encode_documents(docs.select(COLUMNS), ranks)
    round_trip = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return byte_bpe.decode_documents(encoded_df, ranks).select(
        "doc_id",
        "lang",
        "source",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        round_trip.alias("round_trip"),
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("mixing", mix_to_targets),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs, checkpointer = read_documents(spark, sf_dir), IterationCheckpointer(spark)
    for _, stage in PIPELINE_STAGES:
        docs = checkpointer.advance(lambda: stage(spark, docs, sf_dir))
    return docs
