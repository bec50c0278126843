"""Exact token statistics from a histogram of encoded lengths.

Texts are tokenized once, and only pre-aggregated length counts are shuffled. A corpus of T tokens has at most
sqrt(2 T) + 1 distinct lengths, so all downstream statistics are computed exactly from a small table.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from aneroid.llm.documents import bounded_batches, select_id_and_text
from aneroid.llm.tokenizer import Encoder
from aneroid.operators.ordered import with_overall_running_totals
from aneroid.scratch import materialize


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row, including duplicates. Null or empty text has zero tokens.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in bounded_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": encoder.lengths(batch["text"])}
            )

    return select_id_and_text(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_tokens long"
    )


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per distinct `n_tokens` (null counts as 0), with suffix sums over that length and longer ones.

    `n_docs` counts documents of exactly this length. `docs_at_least` and `tokens_at_least` count documents of at least
    this length and their tokens. `truncated_tokens` is the number of corpus tokens retained with this length as the
    context limit. `total_docs` and `total_tokens` are corpus-wide totals.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    by_length = lengths.groupBy(coalesce(length.cast("long"), lit(0)).alias("n_tokens"))
    counts = materialize(by_length.agg(count("*").alias("n_docs")))
    totals = counts.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    suffix_sums = with_overall_running_totals(
        counts.withColumn("longest_first", -length),
        ["longest_first"],
        {"docs_at_least": n_docs, "tokens_at_least": length * n_docs},
    )
    return suffix_sums.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        (total_tokens - col("tokens_at_least") + length * col("docs_at_least")).alias(
            "truncated_tokens"
        ),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest observed `n_tokens` covering that fraction of documents."""
    cumulative_docs = col("total_docs") - col("docs_at_least") + col("n_docs")
    return (
        histogram.withColumn(
            "share", explode(lit(sorted(set(map(float, probabilities)))))
        )
        .filter(
            cumulative_docs >= col("share").cast("decimal(13, 12)") * col("total_docs")
        )
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_lost` and `tokens_kept` per `context_limit`, even if no document has that length."""
    limit = col("context_limit")
    truncated_docs, truncated_doc_tokens = (
        F.max(when(col("n_tokens") > limit, col(suffix_sum)).otherwise(0))
        for suffix_sum in ("docs_at_least", "tokens_at_least")
    )
    tokens_lost = truncated_doc_tokens - limit * truncated_docs
    return (
        histogram.withColumn(
            "context_limit", explode(lit(sorted(set(limits))).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            truncated_docs.alias("docs_cut"),
            tokens_lost.alias("tokens_lost"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        )
    )
