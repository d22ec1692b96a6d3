"""Key integrity checks for stored or published star schemas, since Parquet enforces no keys."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import files
from flightmart.execution import run_concurrently
from flightmart.operators.star import Dimension
from flightmart.plans.flights import star as flights
from flightmart.plans.monthly import star as monthly
from flightmart.scratch import create_scratch_folder


def check_star(
    read_table: Callable[[str], DataFrame],
    fact_table: str,
    dimensions: Sequence[Dimension],
) -> DataFrame:
    """Return one row of integrity metrics per keyed dimension, loading tables via ``read_table``.

    In a valid star schema, ``repeated_keys`` and ``orphan_facts`` are 0. ``unused_members`` may be
    nonzero: a monthly row whose label has no airport name yields dimension rows but no fact row.
    """
    checks = [
        _check_keys(read_table(fact_table), read_table(d.table), d)
        for d in dimensions
        if d.key
    ]
    return reduce(DataFrame.unionByName, checks)


def _check_keys(
    fact_df: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    # Union and count per key instead of joining, so skewed fact keys add no extra cost.
    key_counts_df = (
        fact_df.select(dimension.key, F.lit(True).alias("is_fact"))
        .unionByName(dim_df.select(dimension.key, F.lit(False).alias("is_fact")))
        .groupBy(dimension.key)
        .agg(
            F.count_if("is_fact").alias("uses"),
            F.count_if(~F.col("is_fact")).alias("rows"),
        )
    )
    fact_count = F.col("uses")
    dim_count = F.col("rows")
    metrics = {
        "members": dim_count,
        "facts": fact_count,
        "repeated_keys": F.when(dim_count > 1, 1),
        "orphan_facts": F.when(dim_count == 0, fact_count),
        "unused_members": F.when(fact_count == 0, dim_count),
    }
    totals = [F.zeroifnull(F.sum(count)).alias(name) for name, count in metrics.items()]
    return key_counts_df.agg(F.lit(dimension.table).alias("table_name"), *totals)


def star_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicate keys, orphaned facts and unreferenced dimension rows in both star schemas.

    Existing tables under ``monthly/`` and ``flights/`` in the output directory are read as is. A
    star schema is built first only if it is missing entirely.
    """
    root = output_dir or create_scratch_folder(spark)
    monthly_dir = f"{root}/monthly"
    flights_dir = f"{root}/flights"
    builders = {
        monthly_dir: monthly.monthly_star_build,
        flights_dir: flights.flights_star_build,
    }
    missing_dirs = [
        path for path in builders if files.find_any_child(spark, path) is None
    ]
    run_concurrently(
        spark, [partial(builders[path], spark, data_dir, path) for path in missing_dirs]
    )

    def make_reader(star_dir: str) -> Callable[[str], DataFrame]:
        return lambda name: spark.read.parquet(f"{star_dir}/{name}")

    return check_star(
        make_reader(monthly_dir), monthly.FACT_TABLE, monthly.DIMENSIONS
    ).unionByName(
        check_star(make_reader(flights_dir), flights.FACT_TABLE, flights.DIMENSIONS)
    )
