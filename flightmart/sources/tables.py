"""Plain Parquet I/O for the five input tables in a data directory and for fully overwritten outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightmart import files, schemas

INPUT_SCHEMAS = {
    "monthly_files": schemas.MONTHLY_FILES,
    "monthly_delays": schemas.MONTHLY_DELAYS,
    "monthly_revisions": schemas.MONTHLY_REVISIONS,
    "flight_responses": schemas.FLIGHT_RESPONSES,
    "flight_records": schemas.FLIGHT_RECORDS,
}

# Approximate micro-batch size when processing a backlog of files.
BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns by name, failing if the path or any column is missing.

    Passing the schema to the reader instead would fill a missing column with nulls, and the
    cleaning step would then silently drop every row.
    """
    df = spark.read.parquet(path)
    if missing := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return df.to(schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of unprocessed files."""
    if not files.exists(spark, path := table_path(data_dir, name)):
        raise FileNotFoundError(path)
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxBytesPerTrigger", BYTES_PER_BATCH
        )
        # By default, Spark ignores late-arriving files that are over a week older than the newest.
        .option("maxFileAge", "36500d")
        # The streaming file source rejects a single file path but accepts a glob that matches it.
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def overwrite(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
