"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect query results.
_SETTINGS = {
    # Adaptive query execution splits skewed partitions in joins and writes. With thousands of
    # shuffle partitions, it detects skew only if large block sizes are recorded accurately.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Enlarge the codegen cache, since loads, micro-batches and graph iterations repeat their plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from spark-submit or ``settings``."""
    spark_conf = {**_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("flightmart").config(map=spark_conf).getOrCreate()
    )
