"""Sharded storage for a corpus's token ids. Shards can be read back in full or searched without decoding.

`shards/` contains one zstd-compressed Parquet file per shard. Each has a single row with the wavelet matrix of the
shard's token ids and the ids and lengths of its documents. `manifest/` records each shard's start offset in the global
token stream. It is written last, so a store without a manifest is incomplete. Both are committed by Spark's writers, so
task retries leave no orphaned files.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
)

from aneroid.llm import wavelet
from aneroid.llm.arrays import lengths_to_offsets, pack_segments, unpack_segments
from aneroid.llm.documents import (
    batch_slices,
    bounded_batches,
    held_back,
    select_id_and_text,
)
from aneroid.llm.tokenizer import Encoder
from aneroid.operators.joins import join_lookup
from aneroid.operators.ordered import with_overall_running_totals

TOKENS_PER_SHARD = 1 << 23

_TEXT_BYTES_PER_TASK = 128 << 20
_OCCURRENCES_PER_BATCH = 1 << 16

_MATRIX_COLUMNS = ("n_tokens", "alphabet", "planes", "directory")
_SHARD_SCHEMA = "n_tokens long, alphabet binary, planes binary, directory binary, doc_ids array<long>, lengths array<long>"
_MANIFEST_SCHEMA = "shard long, start long, n_tokens long, n_docs long, file string"


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: wavelet.WaveletMatrix

    def locate(self, local_positions: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Map shard-local positions to a global `position`, a `doc_id` and an `offset` within that document."""
        doc_indices = np.searchsorted(self.offsets, local_positions, "right") - 1
        offsets_in_doc = local_positions - self.offsets[doc_indices]
        return {
            "position": self.start + local_positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": offsets_in_doc,
        }


class TokenStore:
    """Reader for a directory of shards written by `write_tokens`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, global `start`, `n_tokens`, and `ids` as little-endian 32-bit integers."""

        def decode_shard(shard: _Shard) -> Iterator[dict]:
            starts = shard.start + shard.offsets[:-1]
            lengths = np.diff(shard.offsets)
            ids = pack_segments(shard.matrix.decode(), shard.offsets)
            columns = {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": ids,
            }
            return (
                {name: column[rows] for name, column in columns.items()}
                for rows in batch_slices(ids)
            )

        return self._each_shard(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return `position`, `doc_id`, `offset` and `token` per global position, reading only the matching shards."""
        sorted_positions = np.array(sorted(set(positions)), np.int64)

        def lookup_tokens(shard: _Shard) -> Iterator[dict]:
            lo, hi = np.searchsorted(
                sorted_positions, [shard.start, shard.start + shard.matrix.size]
            )
            local_positions = sorted_positions[lo:hi] - shard.start
            yield shard.locate(local_positions) | {
                "token": shard.matrix.access(local_positions).astype(np.int64)
            }

        start = col("start")
        end = col("start") + col("n_tokens")
        matching_shards = self.manifest.filter(
            exists(lit(sorted_positions), lambda pos: (start <= pos) & (pos < end))
        )
        files = [name for (name,) in matching_shards.select("file").collect()]
        return self._each_shard(
            lookup_tokens, "position long, doc_id long, offset long, token long", files
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return `n_occurrences` for each `token`. An empty store returns no rows."""
        token_ids = np.array(sorted(set(tokens)), np.int64)

        def count_in_shard(shard: _Shard) -> Iterator[dict]:
            counts = [
                shard.matrix.rank(token, shard.offsets[-1:])[0] for token in token_ids
            ]
            yield {"token": token_ids, "n": np.array(counts, np.int64)}

        shard_counts = self._each_shard(count_in_shard, "token long, n long")
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the `position`, `doc_id` and `offset` of every occurrence of the token id."""

        def find_occurrences(shard: _Shard) -> Iterator[dict]:
            count = shard.matrix.rank(token, shard.offsets[-1:])[0]
            for batch_start in range(0, count, _OCCURRENCES_PER_BATCH):
                occurrence_indices = np.arange(
                    batch_start, min(batch_start + _OCCURRENCES_PER_BATCH, count)
                )
                yield shard.locate(shard.matrix.select(token, occurrence_indices))

        return self._each_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _each_shard(
        self,
        shard_fn: Callable[[_Shard], Iterator[dict]],
        schema: str,
        files: Sequence[str] | None = None,
    ) -> DataFrame:
        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    matrix = wavelet.from_columns(
                        *(row[name].as_py() for name in _MATRIX_COLUMNS)
                    )
                    offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
                    shard = _Shard(
                        row["start"].as_py(), row["doc_ids"].values, offsets, matrix
                    )
                    yield from map(pa.record_batch, shard_fn(shard))

        shards = _read_shards(self.manifest.sparkSession, self.path, files)
        shards_with_start = join_lookup(
            shards, self.manifest.select("shard", "start"), ["shard"], spread_by="shard"
        )
        return shards_with_start.mapInArrow(process_partition, schema)


def write_tokens(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    *,
    end_id: int = 0,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> TokenStore:
    """Tokenize each text, append `end_id`, and write the token ids to a new store in ascending `doc_id` order.

    Null or empty text is encoded as `end_id` alone. Rows are not deduplicated; rows with the same id are ordered by
    text, and null ids sort last. A shard is closed after the document that brings it to at least `shard_tokens`
    tokens, so documents never span shards. An existing store is never overwritten.
    Other columns are ignored, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)

    @held_back
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _build_shard_row,
            _group_into_shards(
                _encode_batches(batches, vocabulary, end_id), shard_tokens
            ),
        )

    sort_key = col("doc_id").asc_nulls_last()
    sorted_texts = texts.repartitionByRange(
        _task_count(texts), sort_key
    ).sortWithinPartitions(sort_key, "text")
    shards = sorted_texts.mapInArrow(encode_partition, _SHARD_SCHEMA).withColumn(
        "shard", monotonically_increasing_id()
    )
    options = {
        "compression": "zstd",
        "maxRecordsPerFile": "1",
        "parquet.enable.dictionary": "false",
    }
    shards.write.options(**options).parquet(f"{path}/shards")

    shard_sizes = _read_shards(spark, path).select(
        "shard",
        "n_tokens",
        size("lengths").cast("long").alias("n_docs"),
        col("_metadata.file_name").alias("file"),
    )
    shard_offsets = with_overall_running_totals(
        shard_sizes, ["shard"], {"end": col("n_tokens")}
    )
    start = (col("end") - col("n_tokens")).alias("start")
    shard_offsets.select("shard", start, "n_tokens", "n_docs", "file").write.parquet(
        f"{path}/manifest"
    )
    return TokenStore(spark, path)


def _read_shards(
    spark: SparkSession, path: str, files: Sequence[str] | None = None
) -> DataFrame:
    paths = (
        [f"{path}/shards"]
        if files is None
        else [f"{path}/shards/{name}" for name in files]
    )
    return spark.read.schema(f"shard long, {_SHARD_SCHEMA}").parquet(*paths)


def _task_count(texts: DataFrame) -> int:
    """Return a task count that is a multiple of the default parallelism.

    Each task gets enough text to keep undersized shards rare and the encoder's cache hit rate high.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    text_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    return parallelism * math.ceil(text_bytes / (parallelism * _TEXT_BYTES_PER_TASK))


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in bounded_batches(batches):
        encoder = encoder or Encoder(vocabulary)
        ids, offsets = encoder.encode(batch["text"])
        terminated_ids = pack_segments(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "length": np.diff(offsets) + 1,
                "ids": terminated_ids,
            }
        )


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup encoded documents into one batch per shard."""
    buffer, remaining_tokens = [], shard_tokens

    def flush() -> pa.RecordBatch:
        shard = pa.concat_batches(buffer)
        buffer.clear()
        return shard

    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(batch["length"].to_numpy())
            n_rows = min(
                int(np.searchsorted(cumulative_tokens, remaining_tokens)) + 1,
                len(batch),
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield flush()
                remaining_tokens = shard_tokens
    if buffer:
        yield flush()


def _build_shard_row(docs: pa.RecordBatch) -> pa.RecordBatch:
    matrix = wavelet.build(unpack_segments(docs["ids"], np.uint32)[0])
    list_columns = {"doc_ids": docs["doc_id"], "lengths": docs["length"]}
    return pa.record_batch(
        {name: [value] for name, value in matrix.to_columns().items()}
        | {
            name: pa.ListArray.from_arrays([0, len(docs)], values)
            for name, values in list_columns.items()
        }
    )
