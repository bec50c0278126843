"""Compare and deduplicate versions of the same observations."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    month,
    struct,
    when,
)

from aneroid.functions.units import round_half_up
from aneroid.operators.joins import join_lookup
from aneroid.operators.selection import max_per_key
from aneroid.schemas import MEASURES, REJECTED, REPORT_COLUMNS, REPORT_KEY
from aneroid.scratch import materialize

# The version with the latest `landed_at` takes precedence; the measures are only tie-breakers.
VERSION_PRECEDENCE = ("landed_at", "slp", "tmp", "dew", "wnd", "cig", "vis", "prp")


def get_latest_versions(reports: DataFrame) -> DataFrame:
    """Return the latest cleaned report by `landed_at` for each natural key, dropping rows with a null station."""
    return max_per_key(
        reports.filter(col("station").isNotNull()), REPORT_KEY, VERSION_PRECEDENCE
    )


def classify_upserts(reports: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the `get_latest_versions` rows with an `action`: updated if the key is in `stored_df`, else inserted."""
    version = col("version")
    return (
        reports.select(*REPORT_KEY, struct(*VERSION_PRECEDENCE).alias("version"))
        .unionByName(stored_df.select(*REPORT_KEY), allowMissingColumns=True)
        .filter(col("station").isNotNull())
        .groupBy(*REPORT_KEY)
        .agg(
            F.max(version).alias("version"),
            bool_or(version.isNull()).alias("is_stored"),
        )
        .filter(version.isNotNull())
        .select(
            *REPORT_KEY,
            "version.*",
            when(col("is_stored"), "updated").otherwise("inserted").alias("action"),
        )
    )


def find_new_reports(reports: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the distinct reports not in `stored_df`. Unlike `subtract`, this deduplicates before the shuffle."""
    return (
        _count_old_and_new(stored_df, reports).filter("old = 0").select(*REPORT_COLUMNS)
    )


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return the natural keys that have multiple rows, with `n_versions` and their highest ID as `superseded_by`.

    Rows with a null station or timestamp are excluded because they cannot be matched.
    """
    return (
        observations.dropna(subset=["station", "obs_date"])
        .groupBy(*REPORT_KEY)
        .agg(F.max("id").alias("superseded_by"), count("*").alias("n_versions"))
        .filter("n_versions > 1")
    )


def flag_superseded(observations: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add `n_versions` to each row and mark superseded rows as rejected, using the output of `find_duplicate_keys`."""
    rejected_record = when(
        col("id") != col("superseded_by"),
        struct(*observations.columns, "superseded_by"),
    )
    return join_lookup(
        observations, duplicate_keys, REPORT_KEY, "left", null_safe=True
    ).select(
        *observations.columns,
        coalesce("n_versions", lit(1)).alias("n_versions"),
        rejected_record.alias(REJECTED),
    )


def with_conflict_flag(retained_df: DataFrame, superseded_df: DataFrame) -> DataFrame:
    """Add `conflicting` to the rows retained by `flag_superseded`: true if their versions differ in any measure."""
    mismatch_checks = [
        expr(f"NOT min({name}) <=> max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in MEASURES
    ]
    conflicts = (
        retained_df.filter("n_versions > 1")
        .select("id", *MEASURES)
        .union(superseded_df.select("superseded_by", *MEASURES))
        .groupBy("id")
        .agg(reduce(or_, mismatch_checks).alias("conflicting"))
        .filter("conflicting")
    )
    return retained_df.join(materialize(conflicts), "id", "left").fillna(
        False, "conflicting"
    )


def compare_by_month(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the unchanged, removed and added rows from `old_df` to `new_df` per station and calendar month.

    Rows are compared by value, and duplicates are matched one-to-one.
    """
    rounded_measures = {measure: round_half_up(col(measure)) for measure in MEASURES}
    return (
        _count_old_and_new(
            old_df.withColumns(rounded_measures), new_df.withColumns(rounded_measures)
        )
        .groupBy("station", month("obs_date").alias("obs_month"))
        .agg(
            F.sum("old").alias("n_old"),
            F.sum("new").alias("n_new"),
            F.sum(least("old", "new")).alias("n_same"),
        )
        .withColumns(
            {
                "n_removed": col("n_old") - col("n_same"),
                "n_added": col("n_new") - col("n_same"),
            }
        )
    )


def _count_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct report in `old_df` and in `new_df`."""
    combined_df = old_df.selectExpr(*REPORT_COLUMNS, "false AS is_new").union(
        new_df.selectExpr(*REPORT_COLUMNS, "true")
    )
    is_new = col("is_new")
    return combined_df.groupBy(*REPORT_COLUMNS).agg(
        count_if(~is_new).alias("old"), count_if(is_new).alias("new")
    )
