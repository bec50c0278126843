"""Shared helpers for the supervised models: time-based splitting, fitting, scoring and baseline comparison."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from aneroid.functions.units import round_half_up

log = logging.getLogger(__name__)

# Just enough L2 regularization to keep a fit solvable when features are constant or collinear.
RIDGE = 1e-6

_IRLS_ITERATIONS = 3


@dataclass(frozen=True)
class Outcome:
    """Predictions for the held-out year, with the mean errors of the model and a baseline.

    `model` is None if the training set was empty; the errors are None if the test set was empty.
    """

    predictions: DataFrame
    model: PipelineModel | None
    error: float | None
    baseline_error: float | None


def first_hour(year: int) -> int:
    """Return the start of `year` in hours since the Unix epoch."""
    return (date(year, 1, 1) - date(1970, 1, 1)).days * 24


def in_year(year: int) -> Column:
    """Return a predicate for rows whose `hour` falls in `year`."""
    return col("hour").between(first_hour(year), first_hour(year + 1) - 1)


def fit(
    estimator: Estimator,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    save_to: str | None,
) -> PipelineModel | None:
    """Fit a pipeline to predict `label` and save it to `save_to` if given. That directory must not exist yet."""
    if train_df.isEmpty():
        log.warning(
            "there are no training examples, so the baseline stands in for the model"
        )
        return None
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(train_df)
    if save_to:
        model.save(save_to)
        log.info("saved the model in %s", save_to)
    return model


def fit_huber_regression(
    train_df: DataFrame, feature_cols: Sequence[str], delta: float, save_to: str | None
) -> PipelineModel | None:
    """Fit a linear regression with Huber loss, so an outlier has no more influence than a residual of `delta`.

    Uses iteratively reweighted least squares (IRLS), which takes a few passes where a gradient method takes dozens.
    """
    regression = LinearRegression(solver="normal", regParam=RIDGE, weightCol="weight")
    model = None
    weight = delta / greatest(F.abs(col("label") - col("prediction")), lit(delta))
    for iterations_left in reversed(range(_IRLS_ITERATIONS)):
        weighted = with_prediction(model, train_df, untrained=0.0).select(
            "label", *feature_cols, weight.alias("weight")
        )
        model = fit(
            regression, weighted, feature_cols, None if iterations_left else save_to
        )
        if model is None:
            break
    return model


def with_prediction(
    model: PipelineModel | None, df: DataFrame, untrained: float
) -> DataFrame:
    """Add a `prediction` column, falling back to `untrained` if there is no model.

    Rounding to six decimals hides floating-point noise that depends on the order in which partial sums are merged.
    """
    if model is None:
        return df.withColumn("prediction", lit(untrained))
    return model.transform(df).withColumn(
        "prediction", round_half_up(col("prediction"), 6)
    )


def mean_errors(
    metric_name: str, scored: DataFrame, error: Column, baseline_error: Column
) -> tuple[float | None, float | None]:
    """Compute and log the mean model and baseline errors over the scored rows."""
    errors = tuple(scored.agg(avg(error), avg(baseline_error)).first())
    log.info("%s: %s for the model, %s for the baseline", metric_name, *errors)
    return errors
