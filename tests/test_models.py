"""Model tests: accuracy on a held-out year, absence of data leakage, and agreement with NumPy."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from aneroid.models import forecasts, infill, profiles
from aneroid.plans.inputs import Inputs
from aneroid.warehouse.tables import LOCATIONS, OBSERVATIONS
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_observation,
    collect_sorted_rows,
    run_duckdb_query,
)

PREDICTORS = {
    "rain": lambda observations, _: forecasts.predict_rain(observations, 2024),
    "change": lambda observations, _: forecasts.forecast_pressure_change(
        observations, 2024
    ),
    "infill": lambda observations, locations: infill.estimate_pressure(
        observations, locations, 2024
    ),
}

# Reference SQL for each predictor's expected rows: station, hour, label and baseline prediction.
EXAMPLES_SQL = {
    "rain": """-- uses: hourly
        WITH examples AS (
            SELECT h.station, h.obs_hour, max(prp) > 0 AS rained
            FROM (SELECT *, obs_hour + to_hours(unnest([1, 2, 3])) AS later FROM hourly) h
            JOIN identified o ON o.station = h.station AND o.obs_hour = later
            WHERE report_type = 'FM-15' AND prp BETWEEN 0 AND 10
            GROUP BY ALL)
        SELECT *, (SELECT avg(CAST(rained AS INT)) FROM examples WHERE year(obs_hour) < 2024)
        FROM examples WHERE year(obs_hour) = 2024""",
    "change": """-- uses: changes
        SELECT station, obs_hour - INTERVAL 6 HOUR AS start, change, 0
        FROM changes WHERE span = 6 AND year(start) = 2024""",
    "infill": """-- uses: hourly, positions
        SELECT own.station, own.obs_hour, own.slp, avg(other.slp)
        FROM (
            FROM (SELECT DISTINCT station, obs_hour FROM identified WHERE report_type = 'FM-15')
            LEFT JOIN hourly USING (station, obs_hour) SEMI JOIN positions USING (station)) own
        JOIN (FROM hourly SEMI JOIN positions USING (station)) other USING (obs_hour)
        WHERE year(obs_hour) = 2024 AND other.station <> own.station
        GROUP BY ALL""",
}

NETWORK = [
    {"location_id": i, "station": f"S{i}", "lat": 40.0, "lon": -100.0 + i}
    for i in range(6)
]


def make_weather_waves(network=NETWORK):
    """Generate 12 days of observations around 2024-01-01, with pressure and rain waves moving across the network."""
    rows = []
    for hour in range(-144, 144):
        for i, location in enumerate(network):
            slp = round(29.9 + 0.3 * math.sin((hour - 3 * i) / 12), 2)
            time = at("2024-01-01 00:53") + timedelta(hours=hour)
            rows.append(
                make_observation(
                    len(rows),
                    time,
                    station=location["station"],
                    slp=slp,
                    prp=0.1 * (slp < 29.7),
                )
            )
    return rows


def run_and_check_predictor(spark, name, data_dir):
    """Run a predictor and check its keys and labels. Return its result and the label, prediction and baseline arrays."""
    inputs = Inputs(spark, data_dir)
    result = PREDICTORS[name](inputs.observations, inputs.locations)
    actual = collect_sorted_rows(result.predictions)
    expected = run_duckdb_query(EXAMPLES_SQL[name], data_dir)
    assert_same_rows([row[:3] for row in actual], [row[:3] for row in expected])
    return (
        result,
        *np.array(
            [
                (*row[2:], expected_row[3])
                for row, expected_row in zip(actual, expected)
            ],
            dtype=float,
        ).T,
    )


@pytest.mark.parametrize(
    ("name", "power", "at_most"),
    [("rain", 2, 0.75), ("change", 1, 0.9), ("infill", 1, 0.8)],
)
def test_predictors_beat_baseline_on_held_out_year(
    spark, samples, name, power, at_most
):
    result, labels, *predictions = run_and_check_predictor(
        spark, name, str(samples / "sf0.01")
    )
    error, baseline_error = (
        np.nanmean(np.abs(predicted - labels) ** power) for predicted in predictions
    )
    assert error <= at_most * baseline_error
    assert (result.error, result.baseline_error) == pytest.approx(
        (error, baseline_error), rel=1e-3
    )


@pytest.mark.parametrize(
    ("name", "low", "high"), [("rain", 0, 1), ("change", -15, 15), ("infill", 20, 35)]
)
def test_predictions_on_edge_case_data_are_complete_and_in_range(
    spark, awkward_dir, name, low, high
):
    _, _, predictions, _ = run_and_check_predictor(spark, name, awkward_dir)
    assert ((low <= predictions) & (predictions <= high)).all()


@pytest.mark.parametrize("name", ["rain", "change"])
def test_forecasts_are_independent_of_future_data_and_row_order(spark, name):
    def predict_before_cutoff(rows):
        predictions_df = PREDICTORS[name](
            make_df(spark, OBSERVATIONS, rows), None
        ).predictions
        return [
            (*key, predicted)
            for *key, _, predicted in collect_sorted_rows(predictions_df)
            if key[1] < at("2024-01-03")
        ]

    storm = {"slp": 28.0, "prp": 2.0, "wnd": 80.0}
    perturbed_rows = [
        row | storm if row["obs_date"] >= at("2024-01-03") else row
        for row in make_weather_waves()
    ]
    assert (
        predict_before_cutoff(make_weather_waves())
        == predict_before_cutoff(perturbed_rows[::-1])
        != []
    )


def test_infill_ignores_target_station_pressure_in_test_year(spark):
    def get_estimates(rows):
        result = PREDICTORS["infill"](
            make_df(spark, OBSERVATIONS, rows), make_df(spark, LOCATIONS, NETWORK)
        )
        return collect_sorted_rows(
            result.predictions.filter("station = 'S2'"), "obs_hour", "estimated_slp"
        )

    def corrupt_pressure(row):
        is_target = row["station"] == "S2" and row["obs_date"].year == 2024
        return (
            row | {"slp": 25.0 if row["obs_date"].hour % 2 else None}
            if is_target
            else row
        )

    assert (
        get_estimates(make_weather_waves())
        == get_estimates(map(corrupt_pressure, make_weather_waves()))
        != []
    )


def test_barometer_added_in_test_year_does_not_affect_model_or_own_estimates(spark):
    network = [
        {"location_id": i, "station": f"S{i}", "lat": 40.0, "lon": -100.0 + i}
        for i in range(14)
    ]

    def run_infill(first_slp_year, last_year=2024):
        rows = [
            (
                row | {"slp": None}
                if row["station"] == "S6" and row["obs_date"].year < first_slp_year
                else row
            )
            for row in make_weather_waves(network)
            if row["obs_date"].year <= last_year
        ]
        result = PREDICTORS["infill"](
            make_df(spark, OBSERVATIONS, rows), make_df(spark, LOCATIONS, network)
        )
        station_estimates = collect_sorted_rows(
            result.predictions.filter("station = 'S6'"), "obs_hour", "estimated_slp"
        )
        return result.model.stages[-1].coefficients.toArray(), station_estimates

    coefficients, estimates = run_infill(first_slp_year=2024)
    assert coefficients == pytest.approx(
        run_infill(first_slp_year=2024, last_year=2023)[0], abs=1e-7
    )
    assert estimates == run_infill(first_slp_year=2025)[1] != []


def test_forecast_trains_on_all_examples_and_is_robust_to_outliers(spark):
    spiked_rows = [
        row | {"slp": 33.0} if row["id"] % 97 == 0 and row["id"] < 600 else row
        for row in make_weather_waves()
    ]
    result = PREDICTORS["change"](make_df(spark, OBSERVATIONS, spiked_rows), None)
    assert result.model.stages[-1].summary.numInstances == len(NETWORK) * (
        144 - forecasts.PRESSURE_HORIZON_HOURS
    )
    assert result.error < 0.2 * result.baseline_error


def test_saved_model_can_be_loaded(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    result = forecasts.forecast_pressure_change(
        make_df(spark, OBSERVATIONS, make_weather_waves()), 2024, model_dir
    )
    assert (
        PipelineModel.load(model_dir).stages[-1].coefficients
        == result.model.stages[-1].coefficients
    )


@pytest.mark.parametrize(
    "first_day", ["2023-12-28", "2024-01-01"], ids=["constant history", "no history"]
)
@pytest.mark.parametrize(
    ("name", "expected"), [("rain", 0.25), ("change", 0.0), ("infill", 30.0)]
)
def test_predictors_handle_constant_or_empty_training_data(
    spark, name, expected, first_day
):
    constant_rows = [
        row | {"slp": 30.0, "prp": 0.0}
        for row in make_weather_waves()
        if row["obs_date"] >= at(first_day)
    ]
    result = PREDICTORS[name](
        make_df(spark, OBSERVATIONS, constant_rows), make_df(spark, LOCATIONS, NETWORK)
    )
    predictions = [row[3] for row in collect_sorted_rows(result.predictions)]
    assert predictions and all(
        abs(value - expected) <= (0.25 if name == "rain" else 1e-6)
        for value in predictions
    )


def test_climate_types_assign_stations_to_nearest_centroid(spark, data_dir):
    features_sql = """
        SELECT station, avg(tmp), stddev_pop(slp), avg(wnd), avg(CAST(prp > 0 AS INT))
        FROM observations
        WHERE station IS NOT NULL AND report_type = 'FM-15' AND tmp BETWEEN -130 AND 140 AND slp BETWEEN 20 AND 35
            AND wnd BETWEEN 0 AND 250 AND prp BETWEEN 0 AND 10
        GROUP BY station HAVING count(*) >= 100"""
    actual = collect_sorted_rows(
        profiles.climate_types(Inputs(spark, data_dir).observations)
    )
    assert_same_rows(
        [row[:-1] for row in actual], run_duckdb_query(features_sql, data_dir)
    )

    features = np.array([row[1:-1] for row in actual])
    clusters = np.array([row[-1] for row in actual])
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled_features[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    assert (
        np.linalg.norm(scaled_features[:, None] - centroids, axis=2).argmin(axis=1)
        == clusters
    ).all()


def test_seasonal_fit_matches_numpy_least_squares(spark, data_dir):
    series_sql = """-- uses: last_loaded
        SELECT station, list([epoch(obs_date - TIMESTAMP '2000-01-01') / 86400, tmp])
        FROM last_loaded WHERE tmp BETWEEN -130 AND 140
        GROUP BY station HAVING count(DISTINCT month(obs_date)) >= 4 AND count(DISTINCT hour(obs_date)) >= 8"""
    expected = []
    for station, values in run_duckdb_query(series_sql, data_dir):
        days, tmp = np.array(values).T
        harmonics = [
            trig_fn(2 * np.pi * days / period)
            for period in (365.25, 1)
            for trig_fn in (np.sin, np.cos)
        ]
        (intercept, *weights), (rss,), *_ = np.linalg.lstsq(
            np.column_stack([np.ones_like(days), *harmonics]), tmp
        )
        amplitudes = math.hypot(*weights[:2]), math.hypot(*weights[2:])
        expected.append(
            (station, len(tmp), intercept, *amplitudes, math.sqrt(rss / len(tmp)))
        )
    assert_same_rows(
        collect_sorted_rows(
            profiles.seasonal_fit(Inputs(spark, data_dir).observations)
        ),
        expected,
    )


def test_pressure_shapes_match_numpy_pca(spark, data_dir):
    daily_curves_sql = """-- uses: hourly
        SELECT list(slp ORDER BY obs_hour) FROM hourly GROUP BY station, CAST(obs_hour AS DATE) HAVING count(*) = 24"""
    curves = np.array(
        [curve for (curve,) in run_duckdb_query(daily_curves_sql, data_dir)]
    )
    curves = curves[np.abs(np.diff(curves)).round(2).max(axis=1) <= 0.25]
    curves -= curves.mean(axis=1, keepdims=True)
    _, singular_values, components = np.linalg.svd(curves - curves.mean(axis=0))
    expected = [
        (
            i + 1,
            hour,
            loading,
            singular_values[i] ** 2 / (singular_values**2).sum(),
            len(curves),
        )
        for i, component in enumerate(components[:3] if len(curves) >= 25 else [])
        for hour, loading in enumerate(component * np.sign(max(component, key=abs)))
    ]
    assert_same_rows(
        collect_sorted_rows(
            profiles.pressure_shapes(Inputs(spark, data_dir).observations)
        ),
        expected,
    )
