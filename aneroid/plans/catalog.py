"""Registry of plans, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from aneroid.plans import (
    audits,
    climate,
    dimensions,
    impact,
    loading,
    models,
    pressure,
    quality,
    spatial,
    streams,
    summaries,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        loading,
        dimensions,
        audits,
        impact,
        pressure,
        climate,
        quality,
        spatial,
        summaries,
        models,
        streams,
    )
    for name, plan in getmembers(module, isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
