"""Model tests: accuracy on held-out data, data leakage and degenerate input."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from flightmart.operators import clustering
from flightmart.plans.flights.cleaning import read_records
from flightmart.plans.flights.sql import FLIGHT_KEY_COLUMNS, FLIGHTS
from flightmart.plans.models import airport_types, arrivals, forecast
from flightmart.plans.monthly.cleaning import fact_rows, read_fact_rows
from flightmart.plans.reports.sql import scorecard_query, totals_query
from flightmart.schemas import CAUSE_MINUTES, CAUSES
from tests.compare import (
    assert_matches_sql,
    assert_tables_equal,
    run_duckdb_query,
    values,
)
from tests.rows import (
    make_df,
    make_flight_record,
    records,
    make_monthly_row,
    make_monthly_df,
    write_table,
)

REPORTS_SQL = f"""
SELECT * FROM ({scorecard_query("carrier, airport, year, month")})
WHERE month BETWEEN 1 AND 12 AND arr_flights > 0"""


def assert_clusters_converged(points: np.ndarray, labels: np.ndarray) -> None:
    num_clusters = min(4, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(num_clusters))
    centroids = [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    for point, label in zip(points, labels):
        distances = np.linalg.norm(centroids - point, axis=1)
        assert distances[label] <= distances.min() + 0.001


def test_classifier_scores_every_holdout_flight(spark, data_dir):
    scored_df = arrivals.late_arrival_classifier(spark, data_dir)
    holdout_sql = f"""
    SELECT {FLIGHT_KEY_COLUMNS}, arrival_delay >= 15 AS is_late FROM ({FLIGHTS})
    WHERE flight_status = 'landed' AND departure_scheduled >= DATE '2023-11-10'"""
    assert_matches_sql(scored_df.drop("late_probability"), data_dir, holdout_sql)
    assert all(
        0 <= probability <= 1 for probability in values(scored_df, "late_probability")
    )


def test_classifier_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored_pdf = arrivals.late_arrival_classifier(spark, sample_dir).toPandas()
    num_late = scored_pdf.is_late.sum()
    ranks = scored_pdf.late_probability.rank()
    auc = (
        (ranks[scored_pdf.is_late].sum() - num_late * (num_late + 1) / 2)
        / num_late
        / (len(scored_pdf) - num_late)
    )
    assert auc >= 0.65
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.is_late.mean(), abs=0.03
    )


def test_holdout_outcomes_do_not_leak_into_predictions(spark, tiny_dir):
    records_df = read_records(spark, tiny_dir)
    is_holdout = F.col("departure_scheduled") >= "2023-11-10"
    delay_columns = ("departure_delay", "arrival_delay")
    perturbed_df = records_df.withColumns(
        {c: F.when(is_holdout, 500.0).otherwise(F.col(c)) for c in delay_columns}
    )
    expected_df, actual_df = (
        arrivals.predict_late_arrivals(df, dt.date(2023, 11, 10)).drop("is_late")
        for df in (records_df, perturbed_df)
    )
    assert_tables_equal(expected_df, actual_df)


@pytest.mark.parametrize("past_delays", [[], [0.0], [90.0], [0.0, 90.0]])
def test_unseen_codes_are_scored_with_minimal_training_data(spark, past_delays):
    train_rows = [
        make_flight_record(pos=n, flight_icao=f"Z{n}", arrival_delay=d)
        for n, d in enumerate(past_delays)
    ]
    holdout_row = make_flight_record(
        pos=9, airline_icao=None, arrival_icao="XNEW", departure_scheduled="2024-01-01"
    )
    scored_df = arrivals.predict_late_arrivals(
        records(spark, *train_rows, holdout_row), dt.date(2024, 1, 1)
    )
    [probability] = values(scored_df, "late_probability")
    assert 0 < probability < 1


def test_scoring_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    train_rows = [
        make_flight_record(pos=n, flight_icao=f"Z{n}", arrival_delay=90.0 * n)
        for n in range(2)
    ]
    holdout_row = make_flight_record(pos=9, departure_scheduled="2024-01-01")
    scored_df = arrivals.predict_late_arrivals(
        records(spark, *train_rows, holdout_row), dt.date(2024, 1, 1)
    )
    assert values(scored_df, "late_probability") == [pytest.approx(0.5, abs=0.02)]


def test_high_cardinality_flight_numbers_get_weights_without_inflating_joint_model(
    spark, monkeypatch
):
    original_hasher = arrivals.FeatureHasher
    feature_counts = []

    def spy_hasher(**kwargs):
        feature_counts.append(kwargs["numFeatures"])
        return original_hasher(**kwargs)

    monkeypatch.setattr(arrivals, "FeatureHasher", spy_hasher)
    flight_date = F.format_string("2023-10-%d", F.expr("10 + id DIV 20000"))
    flight_columns = {
        "page_id": F.col("id"),
        "flight_date": flight_date,
        "departure_scheduled": flight_date,
        "flight_icao": F.format_string("Z%d", F.col("id") % 20_000),
        "arrival_delay": F.col("id") % 2 * 90.0,
    }
    records_df = (
        spark.range(60_000)
        .crossJoin(records(spark, make_flight_record()))
        .withColumns(flight_columns)
    )
    scored_df = arrivals.predict_late_arrivals(records_df, dt.date(2023, 10, 12))
    counts_df = scored_df.groupBy(
        "is_late", F.round("late_probability", 3).alias("chance")
    ).count()
    # With both training flights late, the weight w solves 30 w = 2 / (1 + exp(w)), so w = 0.0323.
    assert values(counts_df, *counts_df.columns) == [
        (False, 0.492, 10_000),
        (True, 0.508, 10_000),
    ]
    assert max(feature_counts) < 20_000


def test_regression_requires_variance_in_departure_delay(spark):
    delays_by_airline = {
        "FLAT": [(0.0, 0.1), (10.0, 0.1), (20.0, 0.1)],
        "LINE": [(0.0, 3.0), (10.0, 23.0), (None, 900.0)],
        "SAME": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)],
    }
    rows = [
        make_flight_record(
            airline_icao=code,
            flight_icao=f"{code}{n}",
            departure_delay=x,
            arrival_delay=y,
        )
        for code, pairs in delays_by_airline.items()
        for n, (x, y) in enumerate(pairs)
    ]
    regression_df = arrivals.fit_delay_carryover(records(spark, *rows))
    expected = [
        ("FLAT", 3, 0.1, 0.0, None),
        ("LINE", 2, 3.0, 2.0, 1.0),
        ("SAME", 3, None, None, None),
    ]
    assert_tables_equal(regression_df, make_df(spark, regression_df.schema, expected))


def test_forecast_covers_every_report_in_target_year(spark, data_dir):
    forecasts_df = forecast.ontime_forecast(spark, data_dir)
    columns = "carrier, airport, month, arr_flights, ontime_per"
    expected_sql = f"SELECT {columns} FROM ({REPORTS_SQL}) WHERE year = 2023"
    assert_matches_sql(forecasts_df.drop("forecast_per"), data_dir, expected_sql)
    assert all(0 <= rate <= 100 for rate in values(forecasts_df, "forecast_per"))


def test_forecast_outperforms_historical_average_baseline(spark, sample_dir):
    forecasts_pdf = forecast.ontime_forecast(spark, sample_dir).toPandas()
    sql = f"SELECT weighted_avg(ontime_per, arr_flights) FROM ({REPORTS_SQL}) WHERE year < 2023"
    baseline_rate = run_duckdb_query(sample_dir, sql)[0][0].as_py()

    def weighted_mae(rates) -> float:
        return np.average(
            abs(forecasts_pdf.ontime_per - rates), weights=forecasts_pdf.arr_flights
        )

    assert weighted_mae(forecasts_pdf.forecast_per) <= 0.6 * weighted_mae(baseline_rate)


def test_target_and_later_year_measures_do_not_leak_into_forecast(spark, tiny_dir):
    facts_df = read_fact_rows(spark, tiny_dir)
    factor = F.when(F.col("year") >= 2022, 3).otherwise(1)
    perturbed_df = facts_df.withColumns(
        {
            "arr_flights": F.col("arr_flights") * factor,
            "arr_del15": F.col("arr_del15") / factor,
        }
    )
    expected_df, actual_df = (
        forecast.forecast_ontime(df, 2022).drop("arr_flights", "ontime_per")
        for df in (facts_df, perturbed_df)
    )
    assert_tables_equal(expected_df, actual_df)


def test_forecast_uses_default_rate_without_history(spark):
    forecasts_df = forecast.forecast_ontime(
        fact_rows(make_monthly_df(spark, make_monthly_row())), 2022
    )
    assert values(forecasts_df, "forecast_per") == [80.0]


def test_airport_delay_shares_match_sql_and_clusters_converge(spark, data_dir):
    airports_df = airport_types.airport_delay_clusters(spark, data_dir)
    total_expr = " + ".join(CAUSE_MINUTES)
    share_exprs = ", ".join(
        f"{cause}_delay / ({total_expr}) AS {cause}_share" for cause in CAUSES
    )
    sql = f"SELECT airport, {share_exprs} FROM {totals_query('airport')} WHERE {total_expr} > 0"
    assert_matches_sql(airports_df.drop("cluster"), data_dir, sql)
    pdf = airports_df.toPandas()
    assert_clusters_converged(
        pdf[list(airport_types.SHARE_COLUMNS)].to_numpy(), pdf.cluster.to_numpy()
    )


def test_airport_clusters_explain_at_least_half_of_variance(spark, sample_dir):
    pdf = airport_types.airport_delay_clusters(spark, sample_dir).toPandas()
    points = pdf[list(airport_types.SHARE_COLUMNS)]
    squared_errors = (points - points.groupby(pdf.cluster).transform("mean")) ** 2
    assert (
        squared_errors.to_numpy().sum()
        <= 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("count", [1, 2, 3, 4])
def test_up_to_k_airports_form_singleton_clusters(spark, tmp_path, count):
    rows = [
        make_monthly_row(airport=f"A{i}", nas_delay=100.0 * i) for i in range(count)
    ]
    write_table(tmp_path, "monthly_delays", rows)
    airports_df = airport_types.airport_delay_clusters(spark, str(tmp_path))
    assert values(airports_df, "cluster") == list(range(count))


@pytest.mark.parametrize(
    "xs",
    [[0.1], [0.1] * 7 + [0.3] * 7 + [0.7], [0.1] * 200 + [0.1000001, 0.1000002, 1e3]],
)
@pytest.mark.parametrize("poor_start", [False, True])
def test_no_cluster_is_empty_and_duplicates_share_a_cluster(
    spark, monkeypatch, xs, poor_start
):
    if poor_start:
        monkeypatch.setattr(
            clustering, "_best_start", lambda *args: [[-5.0], [-5.0], [-9.0]]
        )
    pdf = clustering.k_means(
        make_df(spark, "x double", [(x,) for x in xs]), ["x"], 4
    ).toPandas()
    assert_clusters_converged(pdf[["x"]].to_numpy(), pdf.cluster.to_numpy())
    assert pdf.groupby("x").cluster.nunique().max() == 1
