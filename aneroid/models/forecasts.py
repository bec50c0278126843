"""Short-range forecasts of rain probability and pressure change from a station's own recent weather.

Both models train on the years before `test_year` and predict that year. To prevent leakage, features never look ahead,
and examples whose label window overlaps the test year are excluded from training.
"""

import math

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    greatest,
    least,
    lit,
    log,
    pmod,
    sin,
    when,
)

from aneroid.analysis.series import hourly_window, hourly_weather, value_at_hour_offset
from aneroid.functions.clock import from_epoch_hour
from aneroid.functions.measures import plausible_or_null
from aneroid.functions.units import round_half_up
from aneroid.models.training import (
    RIDGE,
    Outcome,
    first_hour,
    fit,
    fit_huber_regression,
    in_year,
    mean_errors,
    with_prediction,
)
from aneroid.scratch import materialize

RAIN_HORIZON_HOURS = 3
PRESSURE_HORIZON_HOURS = 6
STANDARD_PRESSURE = 29.92

# Maximum plausible pressure change in inHg, by lag in hours. Features are clipped to these limits to cap spikes.
MAX_PLAUSIBLE_CHANGE = {1: 0.06, 3: 0.15, 6: 0.30, 12: 0.50, 24: 0.80}

# Pressure forecast error in inHg above which the loss is linear rather than quadratic.
HUBER_DELTA = 0.05


def hourly_conditions(observations: DataFrame) -> DataFrame:
    """Aggregate routine reports to one row per station and hour, with the columns that `features` needs."""
    return hourly_weather(
        observations,
        cig=F.min(plausible_or_null("cig")),
        vis=F.min(plausible_or_null("vis")),
        dew_spread=F.min(plausible_or_null("tmp") - plausible_or_null("dew")),
    )


def features() -> dict[str, Column]:
    """Return the feature expressions over `hourly_conditions`. All nulls are imputed with typical values."""
    recent_rain = F.max("prp").over(hourly_window().rangeBetween(-3, -1))
    day_angle = pmod("hour", lit(24)) * (2 * math.pi / 24)
    return {
        "pressure": _impute_and_clip(col("slp") - STANDARD_PRESSURE, -1, 1, typical=0),
        **{
            f"change_{lag}h": _impute_and_clip(
                col("slp") - value_at_hour_offset("slp", -lag), -limit, limit, typical=0
            )
            for lag, limit in MAX_PLAUSIBLE_CHANGE.items()
        },
        "wet_now": when(col("prp") > 0, 1.0).otherwise(0.0),
        "wet_before": when(recent_rain > 0, 1.0).otherwise(0.0),
        "dryness": _impute_and_clip(col("dew_spread"), 0, 40, typical=10),
        "log_ceiling": log(_impute_and_clip(col("cig"), 0, 14, typical=1) + 0.1),
        "visibility": _impute_and_clip(col("vis"), 0, 10, typical=10),
        "wind": _impute_and_clip(col("wnd"), 0, 60, typical=8),
        **{
            f"{trig_fn.__name__}_{harmonic}": trig_fn(day_angle * harmonic)
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        },
    }


def predict_rain(
    observations: DataFrame, test_year: int, save_to: str | None = None
) -> Outcome:
    """Predict the probability of rain in the next three hours with logistic regression.

    The metric is mean squared error (Brier score). The baseline always predicts the training set's base rate of rain.
    """
    feature_exprs = features()
    future_rain = F.max("prp").over(hourly_window().rangeBetween(1, RAIN_HORIZON_HOURS))
    examples = _build_examples(
        observations, feature_exprs, (future_rain > 0).cast("double")
    )
    train_df = examples.filter(col("hour") + RAIN_HORIZON_HOURS < first_hour(test_year))
    label = col("label")
    prediction = col("prediction")

    base_rate = train_df.agg(coalesce(avg(label), lit(0.5))).first()[0]
    # Each iteration scans the data and convergence is quadratic, so tol=0.01 leaves an error of about 0.0001.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=RIDGE, tol=0.01)
    model = fit(estimator, train_df, list(feature_exprs), save_to)
    scored = with_prediction(
        model, examples.filter(in_year(test_year)), untrained=base_rate
    )
    metric_name = f"squared error of rain in {test_year}"
    errors = mean_errors(
        metric_name, scored, (prediction - label) ** 2, (label - base_rate) ** 2
    )
    predictions = scored.select(
        "station",
        _obs_hour(),
        (label > 0).alias("rained"),
        prediction.alias("probability"),
    )
    return Outcome(predictions, model, *errors)


def forecast_pressure_change(
    observations: DataFrame, test_year: int, save_to: str | None = None
) -> Outcome:
    """Forecast the pressure change over the next six hours with Huber regression, without dropping outliers.

    The metric is mean absolute error. The baseline predicts no change.
    """
    feature_exprs = features()
    examples = _build_examples(
        observations,
        feature_exprs,
        round_half_up(value_at_hour_offset("slp", PRESSURE_HORIZON_HOURS) - col("slp")),
    )
    label = col("label")
    prediction = col("prediction")
    train_df = examples.filter(
        col("hour") + PRESSURE_HORIZON_HOURS < first_hour(test_year)
    )

    model = fit_huber_regression(train_df, list(feature_exprs), HUBER_DELTA, save_to)
    scored = with_prediction(model, examples.filter(in_year(test_year)), untrained=0.0)
    metric_name = f"absolute error of pressure change in {test_year}"
    errors = mean_errors(metric_name, scored, F.abs(prediction - label), F.abs(label))
    change_cols = [label.alias("actual_change"), prediction.alias("predicted_change")]
    return Outcome(scored.select("station", _obs_hour(), *change_cols), model, *errors)


def _build_examples(
    observations: DataFrame, feature_exprs: dict[str, Column], label: Column
) -> DataFrame:
    return materialize(
        hourly_conditions(observations)
        .withColumns(feature_exprs | {"label": label})
        .filter(col("slp").isNotNull() & col("label").isNotNull())
        .select("station", "hour", "label", *feature_exprs)
    )


def _impute_and_clip(value: Column, low: float, high: float, typical: float) -> Column:
    return least(greatest(coalesce(value, lit(typical)), lit(low)), lit(high))


def _obs_hour() -> Column:
    return from_epoch_hour(col("hour")).alias("obs_hour")
