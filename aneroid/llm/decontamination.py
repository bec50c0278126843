"""Detect benchmark contamination in documents with greedy string tiling, which also matches reordered passages.

Matching ignores case and punctuation. Each document's word n-grams of length `min_match` (seeds) are joined with the
benchmark's. Every tile is made up of seeds, so an item's seed coverage is an upper bound on its tile coverage. Only
pairs whose upper bound meets the threshold are tiled, and this pruning causes no false negatives.

Null or empty texts on either side never match, nor do items with fewer than `min_match` words. Rows with the same
`doc_id`, including null, get the same result.
Texts are never truncated, other columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, octet_length, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from aneroid.llm.arrays import (
    HashGroups,
    find,
    group_hashes,
    concat_ranges,
    run_start_mask,
)
from aneroid.llm.documents import bounded_batches, select_id_and_text, anti_join_by_id
from aneroid.llm.tiling import greedy_tiles
from aneroid.llm.words import extract_lowercase_words, rolling_hashes
from aneroid.operators.joins import join_lookup
from aneroid.operators.ordered import with_overall_running_totals
from aneroid.scratch import materialize

MIN_MATCH_WORDS = 4
MIN_COVERAGE = 0.5
BENCHMARK_BYTES_PER_PASS = 16 << 20

_TILE_TYPE = pa.struct(
    {"item_word": pa.int64(), "doc_word": pa.int64(), "n_words": pa.int64()}
)
_OVERLAP_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


class _SeedIndex(NamedTuple):
    """Benchmark index: hashed `words`, per-item `offsets`, and seeds grouped by hash with their start positions."""

    item_ids: list[int | None]
    words: np.ndarray
    offsets: np.ndarray
    seeds: HashGroups
    seed_starts: np.ndarray
    seed_length: int

    def starts_of(self, seed_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all start positions of the given distinct seeds in ascending order, and the seed ID at each."""
        group_starts = self.seeds.offsets[seed_ids]
        counts = self.seeds.offsets[seed_ids + 1] - self.seeds.offsets[seed_ids]
        starts = self.seed_starts[self.seeds.order[concat_ranges(group_starts, counts)]]
        order = np.argsort(starts)
        return starts[order], np.repeat(seed_ids, counts)[order]


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = MIN_MATCH_WORDS,
    min_coverage: float = MIN_COVERAGE,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Return document-item pairs where tiles of at least `min_match` words cover at least `min_coverage` of the item.

    `benchmark` needs an integer `item_id` and a `text` column, and is deduplicated. The result has `doc_id`, `item_id`,
    the item's `coverage`, and `tiles`, each with its zero-based starting word position in the item and the document.

    Document texts are never shuffled. The benchmark is sent to tasks in chunks of `bytes_per_pass` plus at most one
    item, and the documents are scanned once per chunk.
    """
    item_bytes = octet_length("text") + 1
    items = materialize(
        select_id_and_text(
            benchmark.select(col("item_id").alias("doc_id"), "text")
        ).distinct()
    )
    items_with_offsets = with_overall_running_totals(
        items.withColumn("tie", xxhash64("text")),
        ["doc_id", "tie"],
        {"end": item_bytes},
    )
    num_passes = -(-(items.agg(F.sum(item_bytes)).first()[0] or 1) // bytes_per_pass)

    pass_results = []
    for pass_idx in range(num_passes):
        chunk = items_with_offsets.where(
            (col("end") - pass_idx * bytes_per_pass).between(1, bytes_per_pass)
        )
        search = partial(
            _search_batches,
            _build_seed_index(chunk.select("doc_id", "text").toArrow(), min_match),
            min_coverage,
        )
        pass_results.append(
            materialize(
                select_id_and_text(docs).mapInArrow(
                    search, from_arrow_schema(_OVERLAP_SCHEMA)
                )
            )
        )
    return reduce(DataFrame.unionByName, pass_results)


def contamination_report(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matching item count, and the item with the highest coverage.

    Ties are broken by the smallest `item_id`. Clean documents have 0 for `n_items` and `coverage` and a null `item_id`.
    """
    top_item = min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id")
    item_coverage = overlaps.groupBy("doc_id", "item_id").agg(
        F.max("coverage").alias("coverage")
    )
    doc_stats = item_coverage.groupBy("doc_id").agg(
        count("*").alias("n_items"), F.max("coverage").alias("coverage"), top_item
    )
    doc_ids = select_id_and_text(docs).select("doc_id")
    joined = join_lookup(
        doc_ids,
        materialize(doc_stats),
        ["doc_id"],
        "left",
        spread_by="doc_id",
        null_safe=True,
    )
    report = joined.fillna({"n_items": 0, "coverage": 0.0})
    return report.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "coverage",
        "item_id",
    )


def drop_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return anti_join_by_id(docs, overlaps)


def _build_seed_index(items: pa.Table, seed_length: int) -> _SeedIndex:
    words = extract_lowercase_words(items["text"].combine_chunks())
    hashes = words.hashes()
    starts = words.window_starts(seed_length)
    seeds = group_hashes(rolling_hashes(hashes, seed_length)[starts])
    return _SeedIndex(
        items["doc_id"].to_pylist(), hashes, words.offsets, seeds, starts, seed_length
    )


def _search_batches(
    index: _SeedIndex, min_coverage: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches):
        words = extract_lowercase_words(batch["text"])
        hashes = words.hashes()
        starts = words.window_starts(index.seed_length)
        seed_ids = find(
            index.seeds.keys, rolling_hashes(hashes, index.seed_length)[starts]
        )
        starts = starts[seed_ids >= 0]
        seed_ids = seed_ids[seed_ids >= 0]
        hit_offsets = np.searchsorted(starts, words.offsets)
        rows = []
        for doc_idx in np.flatnonzero(np.diff(hit_offsets)):
            hits, (doc_start, doc_end) = (
                slice(*hit_offsets[doc_idx : doc_idx + 2]),
                words.offsets[doc_idx : doc_idx + 2],
            )
            overlaps = _tile_items(
                index,
                hashes[doc_start:doc_end],
                starts[hits] - doc_start,
                seed_ids[hits],
                min_coverage,
            )
            rows += [
                {"doc_id": batch["doc_id"][doc_idx].as_py(), **overlap}
                for overlap in overlaps
            ]
        yield pa.RecordBatch.from_pylist(rows, _OVERLAP_SCHEMA)


def _tile_items(
    index: _SeedIndex,
    doc_hashes: np.ndarray,
    seed_starts: np.ndarray,
    seed_ids: np.ndarray,
    min_coverage: float,
) -> Iterator[dict]:
    """Tile the items whose seed coverage meets `min_coverage`. `seed_starts` are word positions in the document."""
    item_seed_starts, item_seed_ids = index.starts_of(np.unique(seed_ids))
    item_indices = np.searchsorted(index.offsets, item_seed_starts, "right") - 1
    hit_offsets = np.append(
        np.flatnonzero(run_start_mask(item_indices)), len(item_indices)
    )
    item_indices = item_indices[hit_offsets[:-1]]
    newly_covered = np.minimum(
        np.diff(item_seed_starts, prepend=-index.seed_length), index.seed_length
    )
    upper_bounds = np.add.reduceat(newly_covered, hit_offsets[:-1]) / (
        index.offsets[item_indices + 1] - index.offsets[item_indices]
    )

    for candidate in np.flatnonzero(upper_bounds >= min_coverage):
        item_idx = item_indices[candidate]
        pattern = index.words[
            index.offsets[item_idx] : index.offsets[item_idx + 1]
        ].tolist()
        shared_starts = seed_starts[
            np.isin(
                seed_ids,
                item_seed_ids[hit_offsets[candidate] : hit_offsets[candidate + 1]],
            )
        ]
        positions = _seed_covered_positions(shared_starts, index.seed_length)
        text = [
            word if position >= 0 else None
            for position, word in zip(positions, doc_hashes[positions].tolist())
        ]
        tiles = greedy_tiles(pattern, text, index.seed_length)
        coverage = sum(tile.length for tile in tiles) / len(pattern)
        if coverage >= min_coverage:
            doc_tiles = sorted(
                (tile.pattern_start, positions[tile.text_start], tile.length)
                for tile in tiles
            )
            yield {
                "item_id": index.item_ids[item_idx],
                "coverage": coverage,
                "tiles": doc_tiles,
            }


def _seed_covered_positions(starts: np.ndarray, seed_length: int) -> list[int]:
    """Return the word positions covered by seeds, with -1 marking each gap. Tiles can only cover these positions."""
    positions = concat_ranges(
        starts,
        np.minimum(np.diff(starts, append=starts[-1] + seed_length), seed_length),
    )
    return np.insert(positions, np.flatnonzero(np.diff(positions) > 1) + 1, -1).tolist()
