"""Helpers for selecting and filtering documents and for processing their text in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from aneroid.llm.arrays import unpack_segments
from aneroid.operators.joins import join_lookup

# Target bytes of text per batch. Texts are never split, so an oversized text gets its own batch.
BATCH_BYTES = 4 << 20

ArrowMapFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_MAX_BUFFERED_BYTES = 128 << 20


def sanitize_text(text: Column) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and nulls with the empty string."""
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` cast to long and the sanitized `text`, followed by `extra_cols`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_text(col("text")).alias("text"),
        *extra_cols
    )


def semi_join_by_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is in `doc_ids`, using null-safe equality."""
    return _filter_by_id(docs, doc_ids, "left_semi")


def anti_join_by_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `doc_ids`, using null-safe equality."""
    return _filter_by_id(docs, doc_ids, "left_anti")


def batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices covering at most `max_bytes` each, or a single oversized text. `texts` must not contain nulls."""
    _, offsets = unpack_segments(texts, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their `text` column, using `batch_slices`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in batch_slices(batch["text"], max_bytes)
    )


def held_back(task: ArrowMapFunction) -> ArrowMapFunction:
    """Buffer a `mapInArrow` function's output until its input ends or the buffer exceeds `_MAX_BUFFERED_BYTES`.

    On some kernels, a worker can deadlock if it writes many megabytes while unread input fills the socket buffer.
    """

    def buffered_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in task(batches):
            buffer.append(result)
            buffered_bytes += result.nbytes
            if buffered_bytes > _MAX_BUFFERED_BYTES:
                yield from buffer
                buffer, buffered_bytes = [], 0
        yield from buffer

    return buffered_task


def _filter_by_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    # Wrap the document columns in a struct to avoid name collisions with the columns the join uses.
    wrapped = docs.select("doc_id", struct("*").alias("row"))
    filtered = join_lookup(
        wrapped,
        doc_ids.select("doc_id"),
        ["doc_id"],
        how,
        spread_by="row",
        null_safe=True,
    )
    return filtered.select("row.*")
