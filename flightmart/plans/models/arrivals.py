"""Predict arrival delays at booking time and after departure."""

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import local_hour
from flightmart.functions.flights import has_status, is_late
from flightmart.functions.measures import any_of, is_missing
from flightmart.functions.text import is_known
from flightmart.operators.joins import lookup, disable_broadcast
from flightmart.plans.flights.cleaning import DELAY_COLUMNS, read_records
from flightmart.plans.flights.latest import get_latest_flights
from flightmart.schemas import FEED, FLIGHT_KEY, ROUTE
from flightmart.scratch import materialize, create_scratch_folder

PREDICTION_START_DATE = dt.date(2023, 11, 10)

# Features available at booking time. Feature hashing lets the model tolerate null or unseen codes.
BOOKING_FEATURES = ("airline_icao", "flight_icao", *ROUTE, "weekday", "hour")
# Hash buckets per distinct feature value, enough to keep collisions rare.
WEIGHTS_PER_VALUE = 16
# L2 penalty, in flights: a code needs many times this number of flights to shift its prediction.
PENALTY_FLIGHTS = 30.0
# The optimizer holds dozens of copies of the weights in one process. High-cardinality features
# that would exceed this limit are fitted separately into a lookup table with one weight per value.
MAX_JOINT_WEIGHTS = 2**17
# Bisection step sizes for a weight between -16 and 16.
_STEP_SIZES = [2.0**power for power in range(3, -11, -1)]


def predict_late_arrivals(records: DataFrame, first_day: dt.date) -> DataFrame:
    """Train on landed flights scheduled before ``first_day`` and score those on or after it."""
    flights = get_latest_flights(
        records,
        "flight_status",
        "arrival_delay",
        "airline_icao",
        "arrival_icao",
        "departure_scheduled",
        hour=local_hour("departure_scheduled"),
    )
    landed = materialize(
        flights.filter(has_status("landed"))
        .withColumn("weekday", F.weekday("departure_scheduled"))
        .withColumn("is_late", is_late("arrival_delay"))
    )
    train_df = landed.filter(F.col("departure_scheduled") < first_day)
    test_df = landed.filter(F.col("departure_scheduled") >= first_day)
    return _with_late_probability(train_df, test_df).select(
        *FLIGHT_KEY, "is_late", "late_probability"
    )


def _with_late_probability(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    distinct_aggs = map(F.approx_count_distinct, BOOKING_FEATURES)
    num_flights, num_late, *cardinalities = train_df.agg(
        F.count("*"), F.count_if("is_late"), *distinct_aggs
    ).first()
    if num_late in (0, num_flights):
        # The training set has fewer than two classes, so fall back to the smoothed base rate.
        return test_df.withColumn(
            "late_probability", F.lit((num_late + 1) / (num_flights + 2))
        )
    joint_cardinalities = dict(zip(BOOKING_FEATURES, cardinalities))
    lookup_features = []
    while WEIGHTS_PER_VALUE * sum(joint_cardinalities.values()) > MAX_JOINT_WEIGHTS:
        lookup_features.append(max(joint_cardinalities, key=joint_cardinalities.get))
        del joint_cardinalities[lookup_features[-1]]
    model = _fit_joint_model(train_df, joint_cardinalities, num_flights)
    log_odds = vector_to_array("rawPrediction")[1].alias("log_odds")
    train_df, test_df = (
        model.transform(df).select(*df.columns, log_odds) for df in (train_df, test_df)
    )
    for feature in reversed(lookup_features):
        weights = materialize(_fit_weights(train_df, feature))
        train_df, test_df = (
            _apply_weights(df, weights, feature) for df in (train_df, test_df)
        )
    return test_df.withColumn("late_probability", _sigmoid(F.col("log_odds")))


def _fit_joint_model(
    train_df: DataFrame, cardinalities: Mapping[str, int], num_flights: int
) -> PipelineModel:
    """Fit a logistic regression on hashed features, given their names and ``cardinalities``."""
    features = list(cardinalities)
    hasher = FeatureHasher(
        numFeatures=WEIGHTS_PER_VALUE * sum(cardinalities.values()),
        inputCols=features,
        categoricalCols=features,
        outputCol="features",
    )
    regression = LogisticRegression(
        regParam=PENALTY_FLIGHTS / num_flights,
        standardization=False,
        tol=1e-4,
        weightCol="count",
    )
    # Timetables repeat weekly, so weighting distinct rows by count keeps a long history cheap to fit.
    label = F.col("is_late").cast("double").alias("label")
    examples = train_df.groupBy(*features, label).count()
    return _strip_training_summary(
        Pipeline(stages=[hasher, regression]).fit(examples), train_df.sparkSession
    )


def _strip_training_summary(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """Save and reload the model to drop its training summary, which references the session.

    Scoring serializes the model, and a session that has observed a query is not serializable.
    """
    path = f"{create_scratch_folder(spark)}/model"
    model.save(path)
    return PipelineModel.load(path)


def _fit_weights(train_df: DataFrame, feature: str) -> DataFrame:
    """Fit an L2-regularized ``weight`` per feature value, using ``log_odds`` as the offset."""
    # Binning the log odds bounds the array size per feature value, regardless of its flight count.
    histograms = (
        train_df.filter(F.isnotnull(feature))
        .groupBy(feature, (F.rint(F.col("log_odds") * 20) / 20).alias("log_odds"))
        .agg(F.count("*").alias("flights"), F.count_if("is_late").alias("late"))
        .groupBy(feature)
        .agg(
            F.sum("late").alias("late"),
            F.sort_array(F.collect_list(F.struct("log_odds", "flights"))).alias(
                "cases"
            ),
        )
    )

    def bisect(weight: Column, step: Column) -> Column:
        def add_expected_late(acc: Column, bucket: Column) -> Column:
            return acc + bucket["flights"] * _sigmoid(bucket["log_odds"] + weight)

        gradient = F.aggregate(
            "cases", PENALTY_FLIGHTS * weight - F.col("late"), add_expected_late
        )
        return weight - step * F.signum(gradient)

    return histograms.select(
        feature, F.aggregate(F.lit(_STEP_SIZES), F.lit(0.0), bisect).alias("weight")
    )


def _apply_weights(flights: DataFrame, weights: DataFrame, feature: str) -> DataFrame:
    joined = lookup(flights, disable_broadcast(weights), [feature], "left")
    return joined.withColumn(
        "log_odds", F.col("log_odds") + F.zeroifnull("weight")
    ).drop("weight")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def fit_delay_carryover(records: DataFrame) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay for each airline.

    Uses only landed flights that reported both delays, since imputed zeros would bias the fit.
    """

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    x, y = DELAY_COLUMNS
    has_both_delays = ~any_of(is_missing(FEED[name]) for name in DELAY_COLUMNS)
    return (
        get_latest_flights(
            records, "flight_status", "airline_icao", x, y, reported=has_both_delays
        )
        .filter(has_status("landed") & is_known("airline_icao") & F.col("reported"))
        .groupBy("airline_icao")
        .agg(
            F.count("*").alias("flights"),
            F.when(has_variance(x), F.regr_intercept(y, x)).alias("intercept"),
            F.when(has_variance(x), F.regr_slope(y, x)).alias("slope"),
            F.when(has_variance(x) & has_variance(y), F.regr_r2(y, x)).alias(
                "r_squared"
            ),
        )
    )


def late_arrival_classifier(
    spark: SparkSession, data_dir: str, first_day: dt.date = PREDICTION_START_DATE
) -> DataFrame:
    """Return the late-arrival probability and actual outcome per flight from ``first_day`` on."""
    return predict_late_arrivals(read_records(spark, data_dir), first_day)


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how departure delay carries over into arrival delay for each airline."""
    return fit_delay_carryover(read_records(spark, data_dir))
