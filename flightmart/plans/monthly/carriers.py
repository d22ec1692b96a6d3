"""Track carriers across name and code changes, which are separate rows in the carrier dimension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import is_calendar_month, month_index, year_month
from flightmart.functions.measures import sum_aggregates
from flightmart.operators.components import connected_components
from flightmart.operators.joins import find_hot_keys, lookup
from flightmart.operators.ranking import first_per_group
from flightmart.plans.monthly.cleaning import get_complete_rows
from flightmart.scratch import materialize
from flightmart.sources.tables import read_table

# Codes and names are nodes in one graph. Codes sort first, so a component's minimum node is a code.
_CODE, _NAME = "code:", "name:"


def build_name_history(complete_rows: DataFrame) -> DataFrame:
    """Build a type 2 name history: one row per carrier code and continuous period under one name.

    Each month uses the name with the most flights, and unreported months do not end a period.
    Each window partition holds one row per month for a single carrier code.
    """
    name_totals = (
        complete_rows.filter(is_calendar_month())
        .groupBy("carrier", year_month(month_index()).alias("period"), "carrier_name")
        .agg(*sum_aggregates("arr_flights"))
    )
    monthly_names = first_per_group(
        name_totals, ["carrier", "period"], [-F.col("arr_flights"), "carrier_name"]
    )
    window = Window.partitionBy("carrier").orderBy("period")
    name_changed = ~F.lag("carrier_name").over(window).eqNullSafe(F.col("carrier_name"))
    return (
        monthly_names.withColumns(
            {"renamed": name_changed, "is_last": F.lead("period").over(window).isNull()}
        )
        .withColumn("version", F.count_if("renamed").over(window).cast("int"))
        .groupBy("carrier", "version", "carrier_name")
        .agg(
            F.min("period").alias("first_month"),
            F.max("period").alias("last_month"),
            F.bool_or("is_last").alias("is_current"),
        )
    )


def build_lineages(complete_rows: DataFrame) -> DataFrame:
    """Group (code, name) pairs into lineages: connected components linked by code or name."""
    edges = materialize(
        complete_rows.groupBy("carrier", "carrier_name")
        .agg(*sum_aggregates("arr_flights"))
        .withColumn("source", F.concat(F.lit(_CODE), "carrier"))
        .withColumn("target", F.concat(F.lit(_NAME), "carrier_name"))
    )
    lineage_by_code = connected_components(edges).select(
        F.col("node").alias("source"),
        F.substr("component", F.lit(len(_CODE) + 1)).alias("lineage"),
    )
    members = lookup(edges, lineage_by_code, ["source"])
    totals = members.groupBy("lineage").agg(
        F.count("*").alias("members"), F.sum("arr_flights").alias("lineage_flights")
    )
    carriers = members.select("carrier", "carrier_name", "lineage")
    return lookup(
        carriers, totals, ["lineage"], hot=find_hot_keys(carriers, ["lineage"])
    )


def carrier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names used by each carrier code, with their effective month ranges."""
    return build_name_history(
        get_complete_rows(read_table(spark, data_dir, "monthly_delays"))
    )


def carrier_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link carrier dimension members that represent one airline across name and code changes."""
    return build_lineages(
        get_complete_rows(read_table(spark, data_dir, "monthly_delays"))
    )
