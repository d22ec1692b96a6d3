"""Connected components and PageRank for the route network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.flights import has_status
from flightmart.functions.text import is_known
from flightmart.operators import graph
from flightmart.operators.components import connected_components
from flightmart.operators.joins import find_hot_keys, lookup
from flightmart.plans.flights.cleaning import flights_clean, read_records
from flightmart.plans.flights.latest import get_latest_flights
from flightmart.scratch import materialize


def to_edges(flights: DataFrame) -> DataFrame:
    """Convert cleaned flights between known airports to edges from ``source`` to ``target``."""
    edges = flights.withColumnsRenamed(
        {"departure_icao": "source", "arrival_icao": "target"}
    )
    return edges.filter(is_known("source") & is_known("target"))


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's connected components, each labelled by its smallest airport code."""
    components = connected_components(to_edges(flights_clean(spark, data_dir)))
    sizes = components.groupBy("component").agg(F.count("*").alias("component_size"))
    with_sizes = lookup(
        components, sizes, ["component"], hot=find_hot_keys(components, ["component"])
    )
    return with_sizes.withColumnRenamed("node", "icao")


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's departure count and PageRank, weighting routes by uncancelled flights."""
    flights = get_latest_flights(
        read_records(spark, data_dir), "flight_status", "arrival_icao"
    )
    routes = materialize(
        to_edges(flights.filter(~has_status("cancelled")))
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    departures = routes.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("flights")
    )
    return lookup(graph.page_rank(routes), departures, ["node"], "left").select(
        F.col("node").alias("icao"),
        F.zeroifnull("flights").alias("departures"),
        "score",
    )
