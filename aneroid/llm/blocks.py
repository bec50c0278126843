"""Attach corpus-wide n-gram statistics to each document without creating one row per n-gram.

The naive approach (explode the n-grams, aggregate, join back) shuffles many times the size of the text and causes
skew, since every occurrence of a common n-gram goes to one task. Instead, documents are materialized once in blocks of
a few megabytes. Each block pre-aggregates its n-grams, partitions the distinct ones by hash range, and sends one packed
request row per range. Each range merges all blocks' aggregates and responds with the totals in request order.

Each key is therefore shuffled once per block regardless of its frequency, and responses omit the keys. Groups receive
at most `FAN_IN` rows on average: with more blocks than that, extra merge levels are added, as in a tree aggregation.

Blocks and their totals are bucketed identically, so a pass that reads them together needs no shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from aneroid.llm.arrays import (
    group_hashes,
    lengths_to_offsets,
    pack_segments,
    run_start_mask,
    unpack_segments,
)
from aneroid.llm.documents import bounded_batches, held_back
from aneroid.operators.skew import shuffle_partitions
from aneroid.scratch import materialize

BLOCK_BYTES = 2 << 20
FAN_IN = 16_384

# Hashing fills buckets unevenly, so use more buckets than shuffle partitions to keep the largest one small.
_BUCKETS_PER_PARTITION = 2

_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
_REQUEST_SCHEMA = "sender long, receiver int, keys binary, values binary"
_RESPONSE_SCHEMA = "sender long, receiver int, values binary"


class HashAggregates(NamedTuple):
    """Distinct hashes in ascending order, each with one integer aggregate or a row of them."""

    keys: np.ndarray
    values: np.ndarray


class DocumentBlocks:
    """Rows with a non-null `text`, materialized in blocks that stay the same across passes and task retries.

    Callbacks passed to `totals` and `map` receive one block's rows as an Arrow batch. For each earlier `totals` result
    in `given`, they also receive a flat array of the totals for the keys that this block emitted.
    """

    def __init__(
        self, rows: DataFrame, block_bytes: int = BLOCK_BYTES, fan_in: int = FAN_IN
    ) -> None:
        @held_back
        def encode_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index, batch in enumerate(bounded_batches(batches, block_bytes)):
                list_columns = [
                    pa.ListArray.from_arrays([0, len(batch)], column)
                    for column in batch.columns
                ]
                yield pa.record_batch(
                    [[index], *list_columns], ["block", *batch.column_names]
                )

        self._buckets = _bucket_count(rows.sparkSession)
        schema = ", ".join(
            ["block long", *(f"{name} array<{dtype}>" for name, dtype in rows.dtypes)]
        )
        id_columns = {
            "task": spark_partition_id(),
            "address": monotonically_increasing_id(),
        }
        blocks = materialize_large_rows(
            rows.mapInArrow(encode_blocks, schema).withColumns(id_columns),
            (self._buckets, "address"),
        )
        # Assign contiguous block ids using an offset lookup with one row per task that wrote blocks.
        task_counts = blocks.groupBy("task").count().toArrow()
        offsets = lengths_to_offsets(task_counts["count"].to_numpy())
        lookup = rows.sparkSession.createDataFrame(
            pa.table({"task": task_counts["task"], "first": offsets[:-1]})
        )
        indexed_blocks = blocks.join(broadcast(lookup), "task").withColumn(
            "block", expr("int(first + block)")
        )
        self._table = indexed_blocks.drop("task", "first")
        self._count = max(int(offsets[-1]), 1)
        self._levels = max(math.ceil(math.log(self._count, fan_in)), 1)

    def totals(
        self,
        aggregate: Callable[..., HashAggregates],
        reducers: Sequence[np.ufunc],
        given: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Aggregate each key's values across all blocks, using one reducer per column, such as `np.add`.

        The result is materialized. Its `values` column holds the totals once per block; use `decompress_values` on it.
        """
        fan = math.ceil(self._count ** (1 / self._levels))
        level = _MergeLevel(
            tuple(reducers),
            fan,
            receivers=fan**self._levels,
            stride=fan ** (self._levels - 1),
        )

        def build_requests(
            block_id: int, address: int, rows: pa.RecordBatch, *prior_totals: np.ndarray
        ) -> pa.Table:
            return level.questions(block_id, address, aggregate(rows, *prior_totals))

        responses = _resolve_requests(
            self._each(build_requests, _REQUEST_SCHEMA, given), level
        )
        return materialize_large_rows(
            responses.repartition(self._buckets, "sender"), (self._buckets, "sender")
        )

    def map(
        self, func: Callable[..., dict], schema: str, given: Sequence[DataFrame]
    ) -> DataFrame:
        """Apply `func` to each block and return its output columns as a DataFrame."""
        return self._each(
            lambda _block_id, _address, *args: pa.table(func(*args)), schema, given
        )

    def _each(
        self, func: Callable[..., pa.Table], schema: str, given: Sequence[DataFrame]
    ) -> DataFrame:
        input_count = len(given)

        @held_back
        def apply_without_totals(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from func(*_decode_block(batch, row_index)).to_batches()

        def apply_with_totals(block: pa.Table, responses: pa.Table) -> pa.Table:
            by_topic = (
                responses.filter(responses["topic"].to_numpy() == topic)
                for topic in range(input_count)
            )
            return func(
                *_decode_block(block, 0),
                *(
                    decompress_values(rows.sort_by("receiver")["values"])
                    for rows in by_topic
                ),
            )

        if not given:
            return self._table.mapInArrow(apply_without_totals, schema)
        keyed_totals = (
            totals.withColumnRenamed("sender", "address") for totals in given
        )
        tagged_totals = [
            totals.withColumn("topic", lit(index))
            for index, totals in enumerate(keyed_totals)
        ]
        responses = reduce(DataFrame.union, tagged_totals)
        return (
            self._table.groupBy("address")
            .cogroup(responses.groupBy("address"))
            .applyInArrow(apply_with_totals, schema)
        )


def decompress_values(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decompress a `values` column into one flat integer array."""
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, values.to_pylist())),
        "<i8",
    )


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files when the query finishes.

    Otherwise the files remain until the next JVM garbage collection, and shuffle data from all passes piles up on disk.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_large_rows(
    rows: DataFrame, buckets: tuple[int, str] | None = None
) -> DataFrame:
    """Materialize large rows with compression and optional bucketing, and delete the upstream shuffle files."""
    with shuffles_freed(rows.sparkSession):
        return materialize(rows, _LARGE_ROW_OPTIONS, buckets)


class _MergeLevel(NamedTuple):
    """One level of the tree aggregation. Receiver ids are in base `fan`, and receiver r ultimately owns hash range r.

    Each level routes a key to the receiver whose id equals the sender's, except that the digit with place value
    `stride` is taken from the id of the key's final owner.
    """

    combine: tuple[np.ufunc, ...]
    fan: int
    receivers: int
    stride: int

    def questions(
        self, sender: int, reply_to: int, aggregates: HashAggregates
    ) -> pa.Table:
        """Build one request row per receiver. `sender` determines the routing, and responses go to `reply_to`."""
        owners = ((aggregates.keys >> 32) * self.receivers >> 32).view(np.int64)
        digits = owners // self.stride % self.fan
        offsets = np.append(np.flatnonzero(run_start_mask(digits)), len(digits))
        receivers = (
            sender
            + (digits[offsets[:-1]] - sender // self.stride % self.fan) * self.stride
        )
        payload = {
            "keys": pack_segments(aggregates.keys, offsets),
            "values": _compress_segments(aggregates.values, offsets),
        }
        routing = {
            "sender": np.full(len(receivers), reply_to, np.int64),
            "receiver": receivers.astype(np.int32),
        }
        return pa.table(routing | payload)

    def merge(self, requests: pa.Table) -> tuple[HashAggregates, np.ndarray]:
        """Merge the partial aggregates, and return the result with the index of each requested key in it."""
        groups = group_hashes(unpack_segments(requests["keys"], np.uint64)[0])
        columns = decompress_values(requests["values"]).reshape(-1, len(self.combine)).T
        totals = np.column_stack(
            [groups.reduce(*pair) for pair in zip(self.combine, columns)]
        )
        return HashAggregates(groups.keys, totals), groups.numbers()


def _resolve_requests(requests: DataFrame, level: _MergeLevel) -> DataFrame:
    def respond(request_group: pa.Table) -> pa.Table:
        merged, indices = level.merge(request_group)
        return _build_response(request_group, merged.values[indices])

    def forward_requests(request_group: pa.Table) -> pa.Table:
        receiver = request_group["receiver"][0].as_py()
        return parent_level.questions(receiver, receiver, level.merge(request_group)[0])

    def forward_responses(
        request_group: pa.Table, response_group: pa.Table
    ) -> pa.Table:
        totals = decompress_values(
            response_group.sort_by("receiver")["values"]
        ).reshape(-1, len(level.combine))
        return _build_response(request_group, totals[level.merge(request_group)[1]])

    by_receiver = _group_round_robin(requests, "receiver", level.receivers)
    if level.stride == 1:
        return by_receiver.applyInArrow(respond, _RESPONSE_SCHEMA)
    parent_level = level._replace(stride=level.stride // level.fan)
    # Both consumers of the requests use the same grouping, so Spark computes and shuffles them only once.
    parent_responses = _resolve_requests(
        by_receiver.applyInArrow(forward_requests, _REQUEST_SCHEMA), parent_level
    )
    parent_responses = parent_responses.withColumn("sender", col("sender").cast("int"))
    return by_receiver.cogroup(
        _group_round_robin(parent_responses, "sender", level.receivers)
    ).applyInArrow(forward_responses, _RESPONSE_SCHEMA)


def _bucket_count(spark: SparkSession) -> int:
    return min(
        _BUCKETS_PER_PARTITION * shuffle_partitions(spark),
        int(spark.conf.get(_MAX_BUCKETS_SETTING)),
    )


def _group_round_robin(
    rows: DataFrame, id_column: str, group_count: int
) -> GroupedData:
    """Group by an id below `group_count`, partitioning the groups round-robin for a better balance than hashing."""
    return rows.repartitionById(
        min(shuffle_partitions(rows.sparkSession), group_count), id_column
    ).groupBy(id_column)


def _build_response(requests: pa.Table, values: np.ndarray) -> pa.Table:
    _, offsets = unpack_segments(requests["keys"], np.uint64)
    return requests.select(["sender", "receiver"]).append_column(
        "values", _compress_segments(values, offsets)
    )


def _compress_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each segment into one binary value. Most counts are 0 or 1, so they end up far smaller than the keys."""
    compress, values = zstandard.ZstdCompressor(level=1).compress, np.ascontiguousarray(
        values, "<i8"
    )
    return pa.array(
        [compress(values[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _decode_block(
    blocks: pa.RecordBatch | pa.Table, row_index: int
) -> tuple[int, int, pa.RecordBatch]:
    columns = {
        name: blocks[name][row_index].values
        for name in blocks.column_names
        if name not in ("block", "address")
    }
    return (
        blocks["block"][row_index].as_py(),
        blocks["address"][row_index].as_py(),
        pa.record_batch(columns),
    )
