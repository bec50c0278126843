"""Mix sources to target weights using hash thresholds, without sorting or shuffling the documents.

Each source meets its target with a number of full epochs, plus one extra copy of every document whose hash is below a
threshold. A histogram of sizes by source and hash prefix locates the bucket in which the target is reached. Only that
bucket is refined with further hash bits, repeatedly, until a single boundary document remains. Samples are nested:
with the same seed, a smaller target selects a subset of what a larger one selects.

A null source is treated like any other source, and a null or empty text has size 0. Rows with the same `doc_id`,
including null, share a hash and are sampled together. Documents are never split, so a source deviates from its target
by at most half the size of its boundary document.
Texts are never truncated, other columns are ignored, and empty input returns no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_divide,
    when,
)

from aneroid.llm.documents import select_id_and_text
from aneroid.llm.sampling import SAMPLING_HASH_BITS, sampling_hash
from aneroid.llm.words import WORD_PATTERN
from aneroid.operators.joins import join_lookup, join_null_safe
from aneroid.operators.ordered import with_overall_running_totals
from aneroid.scratch import materialize

BUCKET_BITS = 12


def count_words(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and the word count as `size`. A mix can also be planned on token counts."""
    texts = select_id_and_text(docs, col("source"))
    size = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    return materialize(texts.select("doc_id", "source", size.alias("size")))


def sum_sizes_by_source(doc_sizes: DataFrame) -> DataFrame:
    """Return the total document size of each `source` as `source_size`."""
    return materialize(
        doc_sizes.groupBy("source").agg(
            coalesce(F.sum("size"), lit(0)).alias("source_size")
        )
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a `weight` from `weights` round-robin, with sources in code-point order and nulls last."""
    ranked = with_overall_running_totals(
        sources.withColumn("unnamed", col("source").isNull()),
        ["unnamed", "source"],
        {"place": lit(1)},
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return ranked.select("source", "source_size", weight.alias("weight"))


def with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Allocate `budget_ratio` times the total `source_size` across sources by `weight`, as their `target`.

    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed by weight. If the
    budget exceeds the total capacity, every target equals its cap. A null or non-positive weight gives a target of 0.

    Sources saturate in order of capacity per unit weight. Each position in that order yields a candidate rate per unit
    weight, assuming all earlier sources are saturated. The highest candidate is the rate that meets the budget.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    weighted = sources.filter(weight > 0).select(
        weight, capacity.alias("most"), (-capacity / weight).alias("last_full_first")
    )
    total_size, total_capacity = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, capacity))
    ).first()
    running_totals = with_overall_running_totals(
        weighted,
        ["last_full_first"],
        {"later_weight": weight, "later_most": col("most")},
    )
    remaining_budget = (
        budget_ratio * (total_size or 0) - (total_capacity or 0.0) + col("later_most")
    )
    rate = (
        running_totals.agg(F.max(remaining_budget / col("later_weight"))).first()[0]
        or 0.0
    )
    target = when(weight > 0, least(capacity, weight * rate)).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(doc_sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return each source's `source_size` and `target`, with the full `epochs` and hash `threshold` that meet it."""
    size = col("source_size")
    target = col("target")
    remaining = col("missing")
    epochs = coalesce(floor(try_divide(target, size)), lit(0))
    targets = materialize(
        targets.select("source", size, target, epochs.alias("epochs"))
    )
    hashed_docs = doc_sizes.filter("size > 0").select(
        "source", "size", sampling_hash(seed).alias("draw")
    )

    partial_epoch_size = (target - col("epochs") * size).alias("missing")
    boundaries = targets.select(
        "source", lit(0).cast("long").alias("bucket"), partial_epoch_size
    ).filter(remaining > 0)
    for low_bits in range(SAMPLING_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = materialize(_refine_boundaries(hashed_docs, boundaries, low_bits))
        if boundaries.filter("lowest < highest").isEmpty():
            break

    threshold = col("lowest") + (2 * remaining >= col("size")).cast("long")
    thresholds = boundaries.select("source", threshold.alias("threshold"))
    return materialize(
        join_null_safe(targets, thresholds, ["source"], "left").fillna({"threshold": 0})
    )


def with_copies(doc_sizes: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return `doc_id`, `source` and `size` with the source's `source_size` and `target`, and the planned `copies`."""
    joined = _with_plan(doc_sizes.select("doc_id", "source", "size"), plan)
    return joined.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _copy_count(seed).alias("copies"),
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row of `docs` as many times as the plan specifies, preserving all columns."""
    joined = _with_plan(docs.select(struct("*").alias("row"), "doc_id", "source"), plan)
    return joined.select(
        "row", explode(array_repeat(lit(0), _copy_count(seed).cast("int")))
    ).select("row.*")


def _refine_boundaries(
    hashed_docs: DataFrame, boundaries: DataFrame, low_bits: int
) -> DataFrame:
    """Split each source's boundary `bucket` and keep the sub-bucket where the remaining size (`missing`) is reached."""
    size, remaining = col("size"), col("missing")
    boundary_buckets = boundaries.select("source", "bucket", "missing")
    histogram = (
        join_lookup(
            hashed_docs, boundary_buckets, ["source"], spread_by="draw", null_safe=True
        )
        .filter(shiftright("draw", low_bits + BUCKET_BITS) == col("bucket"))
        .groupBy("source", "missing", shiftright("draw", low_bits).alias("bucket"))
        .agg(
            F.sum(size).alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    # Each window partition has at most 2**BUCKET_BITS rows, regardless of the source's document count.
    preceding_size = (
        F.sum(size).over(Window.partitionBy("source").orderBy("bucket")) - size
    )
    return histogram.withColumn("missing", remaining - preceding_size).filter(
        (remaining >= 0) & (remaining < size)
    )


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    return join_lookup(
        docs, plan, ["source"], "left", spread_by="doc_id", null_safe=True
    )


def _copy_count(seed: int) -> Column:
    return coalesce(
        col("epochs") + (sampling_hash(seed) < col("threshold")).cast("long"), lit(0)
    )
