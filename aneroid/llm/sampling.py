"""Deterministic hash-based sampling, so reruns and task retries select the same rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    greatest,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from aneroid.llm.documents import select_id_and_text
from aneroid.operators.joins import join_lookup
from aneroid.scratch import materialize

SAMPLING_HASH_BITS = 60


def sampling_hash(seed: int) -> Column:
    """Return a pseudorandom integer in `[0, 2**SAMPLING_HASH_BITS)` that depends only on `seed` and `doc_id`."""
    return shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("long")), 64 - SAMPLING_HASH_BITS
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_by_label(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return a stratified sample of at most `max_examples` full documents, roughly balanced across labels.

    A label with fewer rows than its quota contributes all of them. `labels` has `doc_id` and `label`; rows with a null
    in either are dropped. The result adds `text` and `weight`, the number of rows of its label that an example
    represents. If an ID has several texts, the lexicographically smallest is used.
    Only the bounded list of sampled IDs is broadcast, so unsampled texts are never shuffled.
    """
    labels = labels.select(col("doc_id").cast("long").alias("doc_id"), "label").dropna()
    label_counts = materialize(labels.groupBy("label").count())
    quota = max_examples / max(label_counts.count(), 1)
    approx_rank = sampling_hash(seed=1) / 2**SAMPLING_HASH_BITS * col("count")
    sampled_ids = (
        join_lookup(labels, label_counts, ["label"], spread_by="doc_id")
        .filter(approx_rank < quota)
        .distinct()
        .orderBy(approx_rank, "doc_id", "label")
        .limit(max_examples)
        .select(
            "doc_id", "label", greatest(col("count") / quota, lit(1.0)).alias("weight")
        )
    )
    examples = select_id_and_text(docs).join(
        broadcast(materialize(sampled_ids)), "doc_id"
    )
    repartitioned = examples.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    return materialize(
        repartitioned.groupBy("doc_id", "label", "weight").agg(
            F.min("text").alias("text")
        )
    )
