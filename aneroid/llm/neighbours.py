"""Approximate nearest neighbour search by cosine similarity, merging the results from one HNSW graph per shard.

Vectors are hash-partitioned by ID, so clusters of similar vectors spread evenly across shards. Identical vectors in a
shard share one node. A vector is skipped if it is null, empty or zero, has a null or non-finite component, or has a
null ID. Vectors are only compared with others of the same dimension. Other columns are ignored, and empty input
on either side returns no rows.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from aneroid.llm import hnsw
from aneroid.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from aneroid.llm.blocks import materialize_large_rows

VECTORS_PER_SHARD = 8_192
QUERIES_PER_BLOCK = 8_192
LINKS_PER_NODE = 16
BUILD_BEAM_WIDTH = 64
SEARCH_BEAM_WIDTH = 128

_INDEX_SCHEMA = "shard long, dimensions int, links int, vectors binary, neighbours binary, ids binary, id_offsets binary"


def build_index(
    vectors: DataFrame,
    *,
    shard_vectors: int = VECTORS_PER_SHARD,
    links: int = LINKS_PER_NODE,
    beam: int = BUILD_BEAM_WIDTH,
) -> DataFrame:
    """Index each distinct `vec_id` and `embedding` pair, in shards of about `shard_vectors` vectors.

    The index is a regular DataFrame with one row per shard, and can be saved like any other. Its flat arrays hold the
    node `vectors` as doubles, their `neighbours` by layer, and each node's ascending `ids`, delimited by `id_offsets`.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    num_shards = -(-vectors.count() // shard_vectors) or 1
    by_shard = (
        valid_vectors.withColumn("shard", _hash_partition_id(num_shards))
        .repartition(num_shards, "shard")
        .groupBy("shard", "dimensions")
    )
    return materialize_large_rows(
        by_shard.applyInArrow(
            lambda rows: _build_shard(rows, links, beam), _INDEX_SCHEMA
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam: int = SEARCH_BEAM_WIDTH,
    skip_own_id: bool = True,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query, as `query_id`, `rank`, `vec_id` and `score`.

    `queries` has `vec_id` and `embedding`. The score is the double-precision cosine similarity of the original vectors,
    and ties go to the smaller ID. Vectors that share an ID, on either side, are deduplicated to their highest score.
    Every query block is joined with every shard, so a task holds one of each regardless of input size.
    """
    queries = materialize_large_rows(_filter_valid_vectors(queries))
    num_blocks = -(-queries.count() // queries_per_block) or 1
    by_block = queries.groupBy(
        "dimensions", _hash_partition_id(num_blocks).alias("block")
    )
    query_blocks = by_block.agg(
        collect_list(struct("vec_id", "embedding")).alias("queries")
    )
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0
    shard_block_pairs = index.withColumn("block", _explode_range(num_blocks - 1)).join(
        query_blocks.withColumn("shard", _explode_range(max_shard_id)).hint("merge"),
        ["dimensions", "block", "shard"],
    )
    search_partition = partial(_search_shards, k, max(beam, k + 1), skip_own_id)
    candidates = shard_block_pairs.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = deduplicated.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = typed.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.distinct().withColumn("dimensions", size("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _explode_range(max_value: int) -> Column:
    return explode(sequence(lit(0), lit(max_value).cast("long")))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarities stay bit-identical."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(scaled: np.ndarray) -> np.ndarray:
    return (scaled / _l2_norms(scaled)[:, None]).astype(np.float32)


def _build_shard(rows: pa.Table, links: int, beam: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
    _, first_indices, inverse_indices = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    permutation = np.argsort(mix64(ids[first_indices].view(np.uint64)), kind="stable")
    vectors = vectors[first_indices[permutation]]
    nodes = np.argsort(permutation)[inverse_indices]
    arrays = {
        "vectors": vectors,
        "neighbours": hnsw.build_graph(
            _l2_normalize(_rescale_vectors(vectors)), links, beam
        ).flat_neighbours(),
        "ids": ids[np.argsort(nodes, kind="stable")],
        "id_offsets": lengths_to_offsets(np.bincount(nodes)),
    }
    metadata = {
        "shard": rows["shard"][:1],
        "dimensions": rows["dimensions"][:1],
        "links": pa.array([links], pa.int32()),
    }
    return pa.table(
        metadata | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _search_shards(
    k: int, beam: int, skip_own_id: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (row for batch in batches for row in batch.to_struct_array()):
        shape = (-1, pair["dimensions"].as_py())
        query_block = pair["queries"].values
        ids, id_offsets = (
            np.frombuffer(pair[name].as_py(), "<i8") for name in ("ids", "id_offsets")
        )
        vectors = _rescale_vectors(
            np.frombuffer(pair["vectors"].as_py(), "<f8").reshape(shape)
        )
        neighbours = np.frombuffer(pair["neighbours"].as_py(), "<i4")
        graph = hnsw.from_flat(
            _l2_normalize(vectors), neighbours, pair["links"].as_py()
        )
        queries = _rescale_vectors(
            query_block.field("embedding").flatten().to_numpy().reshape(shape)
        )

        for rows, candidates in graph.search(_l2_normalize(queries), beam):
            query_indices = rows.start + np.nonzero(candidates != hnsw.NONE)[0]
            nodes = candidates[candidates != hnsw.NONE]
            left = queries[query_indices]
            right = vectors[nodes]
            scores = (left * right).sum(axis=1) / (_l2_norms(left) * _l2_norms(right))
            # All IDs of a node have the same score, so only the first k + 1 can reach the top k.
            counts = np.minimum(id_offsets[nodes + 1] - id_offsets[nodes], k + 1)
            hits = {
                "query_id": np.repeat(
                    query_block.field("vec_id").to_numpy()[query_indices], counts
                ),
                "vec_id": ids[concat_ranges(id_offsets[nodes], counts)],
                "score": np.repeat(scores, counts),
            }
            yield _top_k_per_query(hits, k, skip_own_id)


def _top_k_per_query(
    hits: dict[str, np.ndarray], k: int, skip_own_id: bool
) -> pa.RecordBatch:
    order = np.lexsort((hits["vec_id"], -hits["score"], hits["query_id"]))
    if skip_own_id:
        order = order[hits["query_id"][order] != hits["vec_id"][order]]
    query_ids = hits["query_id"][order]
    return pa.record_batch(hits).take(
        order[np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k]
    )
