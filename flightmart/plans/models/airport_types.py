"""Cluster airports by delay cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.measures import is_finite_positive, sum_aggregates, row_sum
from flightmart.operators.clustering import k_means
from flightmart.plans.monthly.cleaning import read_fact_rows
from flightmart.schemas import CAUSE_MINUTES, CAUSES
from flightmart.scratch import materialize

SHARE_COLUMNS = tuple(f"{cause}_share" for cause in CAUSES)


def compute_cause_shares(facts: DataFrame) -> DataFrame:
    """Compute each cause's share of delay minutes per airport, skipping airports with none."""
    total = row_sum(CAUSE_MINUTES)
    shares = [
        (F.col(minutes) / total).alias(name)
        for minutes, name in zip(CAUSE_MINUTES, SHARE_COLUMNS)
    ]
    airport_totals = facts.groupBy("airport").agg(*sum_aggregates(*CAUSE_MINUTES))
    return airport_totals.filter(is_finite_positive(total)).select("airport", *shares)


def airport_delay_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Return each airport's shares of the five delay causes and its k-means ``cluster``."""
    return k_means(
        materialize(compute_cause_shares(read_fact_rows(spark, data_dir))),
        SHARE_COLUMNS,
        clusters,
    )
