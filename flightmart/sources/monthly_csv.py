"""CSV parsing for the monthly statistics.

Spark's CSV reader maps columns by position and assumes one header for all files, but column
order varies between these files. This module splits the text into lines, attaches the file's
header layout to each line, and maps fields to the declared schema by name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from flightmart.operators.joins import lookup
from flightmart.operators.parallelism import pushdown_barrier, repartition_scan
from flightmart.schemas import DOUBLE, LONG, MONTHLY_DELAYS
from flightmart.scratch import materialize

# Tokens parsed as null, whether quoted or unquoted.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")
REPEATED_HEADER = "repeated_header"

# A field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# A cast alone would also accept strings such as "12d", "0x1p3" and "inf".
_NUMBER_PATTERNS = {
    LONG: r"^ *[+-]?\d+ *\z",
    DOUBLE: r"^ *[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)? *\z",
}


def extract_lines(files_df: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into data lines, preserving the other columns.

    The lines are repartitioned so that a single large file is parsed in parallel.
    """
    passthrough_columns = [name for name in files_df.columns if name != "content"]
    lines = F.array_remove(F.split("content", r"\r?\n"), "")
    split_df = files_df.select(
        *passthrough_columns, pushdown_barrier(lines).alias("lines")
    )
    numbered_df = _with_header_layout(split_df, F.get("lines", 0)).select(
        *passthrough_columns,
        "layout",
        F.posexplode("lines").alias("line_number", "line"),
    )
    return repartition_scan(
        numbered_df.filter("line_number > 0"), "file_id", "line_number"
    ).drop("line_number")


def extract_headers(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its first non-empty line as ``header``."""
    header = F.regexp_extract("content", r"(?d)\A(?:\r?\n)*+(.*?)(?:\r?\n|\z)", 1)
    return files_df.withColumn("header", header).filter("header != ''").drop("content")


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` of each CSV file at ``path``, with the file URI as ``file_id``."""
    return _get_first_lines(_read_nonempty_lines(spark, path)).drop("header_place")


def find_missing_columns(headers_df: DataFrame) -> DataFrame:
    """Return the rows whose ``header`` lacks schema columns, listing those in ``missing``."""
    missing = F.array_except(
        F.lit(MONTHLY_DELAYS.names), _split_fields(F.col("header"))
    )
    return (
        headers_df.withColumn("missing", missing)
        .filter(F.size("missing") > 0)
        .drop("header")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the data lines of the CSV files at ``path``, with the file URI as ``file_id``.

    Files are read in regular text input splits, so there is no limit on file size.
    """
    lines_df = _read_nonempty_lines(spark, path)
    headers_df = materialize(
        _with_header_layout(_get_first_lines(lines_df), F.col("header"))
    )
    indexed_df = _filter_first_split(lines_df).unionByName(
        lines_df.filter("split > 0"), allowMissingColumns=True
    )
    return (
        lookup(indexed_df, headers_df, ["file_id"])
        .filter(~F.col("place").eqNullSafe(F.col("header_place")))
        .select("file_id", "layout", "line")
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines into the 21 typed columns and a rejection ``reason``, null for valid lines.

    A line is rejected if it has more fields than its header or an invalid numeric value. Fields
    missing from the line or header are null. Only rejected lines keep their raw text in ``line``.
    Duplicate header lines get the reason ``REPEATED_HEADER``, as rejecting them loses no data.
    """
    passthrough_columns = [
        name for name in lines_df.columns if name not in ("layout", "line")
    ]
    text_columns = {
        f"{name}_text": F.get("fields", F.col("layout.places")[index])
        for index, name in enumerate(MONTHLY_DELAYS.names)
    }
    reason = F.when(F.size("fields") > F.col("layout.width"), "too_many_fields")
    for field in MONTHLY_DELAYS:
        if field.dataType in _NUMBER_PATTERNS:
            cast_failed = (
                F.col(field.name).isNull() & F.col(f"{field.name}_text").isNotNull()
            )
            reason = reason.when(cast_failed, f"bad_number:{field.name}")
    is_header = F.col("reason").isNotNull() & (
        F.xxhash64("line") == F.col("layout.hash")
    )
    return (
        lines_df.withColumn("fields", pushdown_barrier(_split_fields(F.col("line"))))
        .withColumns(text_columns)
        .withColumns({field.name: _cast_field(field) for field in MONTHLY_DELAYS})
        .withColumn("reason", reason)
        .withColumn(
            "reason", F.when(is_header, REPEATED_HEADER).otherwise(F.col("reason"))
        )
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .select(*passthrough_columns, *MONTHLY_DELAYS.names, "reason", "line")
    )


def _read_nonempty_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )
    return lines_df.filter(F.col("line") != "")


def _filter_first_split(lines_df: DataFrame) -> DataFrame:
    """Keep each file's first split and add a ``place`` ID, in scan order so it is deterministic."""
    return lines_df.filter("split = 0").withColumn(
        "place", F.monotonically_increasing_id()
    )


def _get_first_lines(lines_df: DataFrame) -> DataFrame:
    header = F.min_by("line", "place").alias("header")
    position = F.min("place").alias("header_place")
    return _filter_first_split(lines_df).groupBy("file_id").agg(header, position)


def _with_header_layout(df: DataFrame, header: Column) -> DataFrame:
    """Add ``layout``: the header's hash, field count and schema column indices (-1 if absent)."""
    indices = [
        (F.array_position("names", name) - 1).cast("int")
        for name in MONTHLY_DELAYS.names
    ]
    layout = F.struct(
        F.xxhash64(header).alias("hash"),
        F.size("names").alias("width"),
        F.array(indices).alias("places"),
    )
    return (
        df.withColumn("names", _split_fields(header))
        .withColumn("layout", layout)
        .drop("names")
    )


def _split_fields(line: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)),
        _parse_field,
    )


def _parse_field(field: Column) -> Column:
    """Unquote a field, or return null if it is a missing-value token."""
    null_tokens = [
        variant for token in MISSING_TOKENS for variant in (token, f'"{token}"')
    ]
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin(null_tokens), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def _cast_field(field: StructField) -> Column:
    text = F.col(f"{field.name}_text")
    if field.dataType not in _NUMBER_PATTERNS:
        return text
    return F.when(
        text.rlike(_NUMBER_PATTERNS[field.dataType]), text.try_cast(field.dataType)
    )
