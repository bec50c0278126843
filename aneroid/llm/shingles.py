"""Task-level steps of the Jaccard join, run per document block or per tile of classes. See `jaccard` for the plan."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from aneroid.llm.arrays import (
    group_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_segments,
    concat_ranges,
    run_start_mask,
    unpack_segments,
)
from aneroid.llm.blocks import HashAggregates
from aneroid.llm.divide_skip import InvertedIndex
from aneroid.llm.words import split_on_whitespace, rolling_hashes

_SIGN_BIT = -(1 << 63)


class _Slice(NamedTuple):
    """Document classes sorted by ascending size. `rows` holds their indices in the tile, which has the same order."""

    rows: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    offsets: np.ndarray
    cells: pa.ChunkedArray


class ShingleJoin(NamedTuple):
    """Steps of a similarity join on `shingle_words`-word shingles with a threshold of `numerator / denominator`."""

    shingle_words: int
    numerator: int
    denominator: int

    def similar(
        self, overlap: np.ndarray | Column, summed_sizes: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether two sets with this overlap meet the Jaccard similarity threshold."""
        return self.denominator * overlap >= self.numerator * (summed_sizes - overlap)

    def count_holders(self, docs: pa.RecordBatch) -> HashAggregates:
        """Return each shingle's document frequency and candidate cell. The minimum cell across blocks is used.

        A shingle that repeats within the block uses the id of its first document with the sign bit set, so large
        clusters get their own cells. All other shingles use one cell for the whole block, which needs no extra space
        and batches scattered pairs into a single search.
        """
        keys, shingles, doc_indices = self._postings(docs)
        doc_ids = docs["doc_id"].fill_null(0).to_numpy()
        frequencies = np.bincount(shingles)
        cells = np.where(
            frequencies > 1,
            doc_ids[doc_indices[run_start_mask(shingles)]] | _SIGN_BIT,
            doc_ids[0] & ~_SIGN_BIT,
        )
        return HashAggregates(keys, np.column_stack([frequencies, cells]))

    def profile(self, docs: pa.RecordBatch, totals: np.ndarray) -> dict:
        """Return each document's `shared` shingles, rarest first, and the `cells` of its prefix-filter shingles.

        Any match must share at least one prefix shingle. Both columns are empty for a document that cannot match.
        `typicality` is the mean log frequency of the document's shingles.
        """
        keys, shingles, doc_indices = self._postings(docs)
        frequencies, cells = totals.reshape(-1, 2).T
        is_shared = frequencies[shingles] > 1
        sizes = np.bincount(doc_indices, minlength=len(docs))
        shared_counts = np.bincount(doc_indices[is_shared], minlength=len(docs))
        min_overlaps = -(-self.numerator * sizes // self.denominator)
        is_candidate = (shared_counts >= np.maximum(min_overlaps, 1)) & np.array(
            docs["doc_id"].is_valid()
        )

        typicality = np.bincount(
            doc_indices, np.log(frequencies)[shingles], len(docs)
        ) / np.maximum(sizes, 1)
        keep_mask = is_shared & is_candidate[doc_indices]
        shingles = shingles[keep_mask][
            np.lexsort((frequencies[shingles[keep_mask]], doc_indices[keep_mask]))
        ]
        offsets = lengths_to_offsets(shared_counts * is_candidate)
        prefix_lengths = (shared_counts - min_overlaps + 1) * is_candidate
        return {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "shared": pack_segments(keys[shingles], offsets),
            "cells": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths),
                cells[shingles[concat_ranges(offsets[:-1], prefix_lengths)]],
            ),
            "typicality": typicality,
        }

    def near_pivot(
        self, shared_shingles: pa.Array, sizes: pa.Array, pivots: pa.Array
    ) -> pa.Array:
        """Return whether each class has a pivot and is within half the maximum Jaccard distance of it."""
        is_near = np.zeros(len(shared_shingles), bool)
        for row in np.flatnonzero(pivots.is_valid()):
            shingles, pivot = (
                np.frombuffer(column[row].as_py(), np.uint64)
                for column in (shared_shingles, pivots)
            )
            overlap = len(np.intersect1d(shingles, pivot, assume_unique=True))
            union_size = sizes[row].as_py() + len(pivot) - overlap
            is_near[row] = (
                2 * self.denominator * overlap
                >= (self.numerator + self.denominator) * union_size
            )
        return pa.array(is_near)

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the matching document count and a connected `hub` for each class with matches assigned to the tile."""
        tile = tile.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
        nodes, member_counts, slice_ids = (
            tile[name].to_numpy() for name in ("node", "members", "slice")
        )
        cell, first_id, second_id = (
            tile[name][0].as_py() for name in ("cell", "first_slice", "second_slice")
        )
        slices = {
            slice_id: _build_slice(tile, np.flatnonzero(slice_ids == slice_id))
            for slice_id in {first_id, second_id}
        }
        cliques = (
            pc.index_in(tile["clique"], tile["clique"], skip_nulls=True)
            .fill_null(-1)
            .to_numpy()
        )

        match_counts = np.zeros(len(tile), np.int64)
        hubs = np.arange(len(tile))
        for probe_id, build_id in sorted(
            {(first_id, second_id), (second_id, first_id)}
        ):
            for row, matches in self._partners(
                slices[probe_id], slices[build_id], cell
            ):
                if cliques[row] >= 0:
                    matches = matches[cliques[matches] != cliques[row]]
                match_counts[row] += member_counts[matches].sum()
                match_counts[matches] += member_counts[row]
                merge_mask = np.zeros(len(tile), bool)
                merge_mask[hubs[matches]] = True
                hubs[merge_mask[hubs]] = hubs[row]
        return pa.table({"node": nodes, "hub": nodes[hubs], "n": match_counts}).filter(
            match_counts > 0
        )

    def _partners(
        self, probe_side: _Slice, build_side: _Slice, cell: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe row with its matches assigned to this cell, among later (and so no smaller) rows."""
        index = InvertedIndex(build_side.shingles, build_side.offsets)
        range_starts = np.searchsorted(build_side.rows, probe_side.rows, "right")
        range_ends = np.searchsorted(
            build_side.sizes,
            probe_side.sizes * self.denominator // self.numerator,
            "right",
        )
        min_overlaps = -(
            -2
            * self.numerator
            * probe_side.sizes
            // (self.numerator + self.denominator)
        )
        for i in np.flatnonzero(
            (range_starts < range_ends) & (np.diff(probe_side.offsets) >= min_overlaps)
        ):
            query = probe_side.shingles[
                probe_side.offsets[i] : probe_side.offsets[i + 1]
            ]
            prefix = query[: len(query) - min_overlaps[i] + 1]
            in_cell = probe_side.cells[i].values.to_numpy()[: len(prefix)] == cell
            if not in_cell.any():
                continue
            matches, overlaps = index.search(
                query, int(min_overlaps[i]), range(range_starts[i], range_ends[i])
            )
            matches = matches[
                self.similar(overlaps, probe_side.sizes[i] + build_side.sizes[matches])
            ]
            if len(matches):
                yield probe_side.rows[i], build_side.rows[
                    matches[in_cell[index.first_held(prefix, matches)]]
                ]

    def _postings(
        self, docs: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes and the distinct (shingle index, document index) pairs, by shingle."""
        words = split_on_whitespace(pc.ascii_lower(docs["text"]))
        hashes = words.hashes()
        starts = words.window_starts(self.shingle_words)
        shingles = [rolling_hashes(hashes, self.shingle_words)[starts]]
        doc_indices = [words.text_numbers()[starts]]
        for length in range(1, self.shingle_words):
            short_docs = np.flatnonzero(words.counts() == length)
            short_doc_hashes = hashes[
                concat_ranges(words.offsets[short_docs], words.counts()[short_docs])
            ]
            shingles.append(rolling_hashes(short_doc_hashes, length)[::length])
            doc_indices.append(short_docs)
        groups = group_hashes(np.concatenate(shingles))
        shingle_indices = offsets_to_segment_ids(groups.offsets)
        doc_indices = np.concatenate(doc_indices)[groups.order]
        is_distinct = run_start_mask(shingle_indices) | run_start_mask(doc_indices)
        return groups.keys, shingle_indices[is_distinct], doc_indices[is_distinct]


def _build_slice(tile: pa.Table, rows: np.ndarray) -> _Slice:
    subset = tile.take(rows)
    return _Slice(
        rows,
        subset["n_shingles"].to_numpy(),
        *unpack_segments(subset["shared"], np.uint64),
        subset["cells"]
    )
