"""Corpus table readers and column helpers shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart import files
from flightmart.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A table with fewer bytes per core than this has too few row groups to keep every core busy.
_SMALL_BYTES_PER_CORE = 8 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is small."""
    path = table_path(data_dir, "documents")
    docs = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if files.size(spark, path) < num_cores * _SMALL_BYTES_PER_CORE:
        return docs.repartition(num_cores, "doc_id")
    return docs


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column``, aliased as ``label``, from the ``labels`` table."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.select("doc_id", F.col(column).alias("label"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns the row to ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a compact, non-null join key that matches only rows with the same id and text."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    return F.struct(doc_id.alias("id"), F.xxhash64("doc_id", "text").alias("hash"))


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1), stable across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any of the same name.

    The struct is expanded by a generator, so a later filter cannot make Spark evaluate it twice.
    """
    temp_column = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_column, struct)
    base_df = struct_df.drop(*struct_df.schema[temp_column].dataType.names)
    return base_df.select("*", F.inline(F.array(temp_column))).drop(temp_column)


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Return a deterministic, class-balanced sample of at most ``size`` labelled documents.

    ``labels`` has a ``doc_id`` and a ``label``; rows where either is null are ignored. The result
    has one row per id with ``label``, the other columns of ``docs``, and ``weight``, the number of
    labelled documents that the row represents. Only ids are sampled and broadcast, so no text
    outside the sample is shuffled.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = dict(
        labels.groupBy("label").count().orderBy(F.desc("count"), "label").take(size)
    )
    quota = size // max(len(counts), 1)
    label_count = F.lit(1)
    if counts:
        label_count = F.map_from_arrays(
            F.lit(list(counts)), F.lit(list(counts.values()))
        )[F.col("label")]
    sample_key = uniform(F.lit("sample"), "doc_id")
    sampled_ids = (
        labels.filter(sample_key * label_count < 1.2 * quota + 50)
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("label").orderBy(sample_key)),
        )
        .filter(F.col("place") <= quota)
        .select(
            "doc_id",
            "label",
            F.greatest(label_count / quota, F.lit(1.0)).alias("weight"),
        )
    )
    columns = ["label", "weight", *docs.drop("doc_id").columns]
    return (
        docs.join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select("doc_id", "row.*")
    )
