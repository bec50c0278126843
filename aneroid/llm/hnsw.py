"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Layer 0 contains every node, and each higher layer contains 1 / `links` of the nodes below it. A search descends the
upper layers greedily, then runs a beam search on layer 0. Nodes are numbered in random order and the lowest IDs get the
highest levels, so each layer is a dense array with one row of neighbours per node, and node 0 is the entry point.
Searches are vectorized across queries and nodes are inserted in small batches, which keeps the work inside NumPy.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from aneroid.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

NONE = -1

_SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4


class HnswGraph(NamedTuple):
    """An HNSW graph where `layers[l][n]` lists the neighbours of node n on layer l, padded with `NONE`."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def flat_neighbours(self) -> np.ndarray:
        """Flatten all layers into one array that `from_flat` can restore."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query batch's slice and the `beam_width` nearest nodes found per query, nearest first."""
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            row_slice = slice(start, start + _SEARCH_BATCH_SIZE)
            nodes = np.zeros((len(queries[row_slice]), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nodes, _ = self._search_layer(
                    level, queries[row_slice], nodes, 1 if level else beam_width
                )
            yield row_slice, nodes

    def insert(self, start: int, stop: int, beam_width: int) -> None:
        """Insert the nodes in [`start`, `stop`), linking them to earlier nodes, including those in the same batch."""
        entry_points = np.zeros((stop - start, 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            new_nodes = np.arange(start, min(stop, len(layer)), dtype=np.int32)
            entry_points, similarities = self._search_layer(
                level,
                self.vectors[start:stop],
                entry_points,
                beam_width if len(new_nodes) else 1,
            )
            if not len(new_nodes):
                continue
            is_earlier = new_nodes < new_nodes[:, None]
            peers = np.where(is_earlier, new_nodes, NONE)
            peer_similarities = np.where(
                is_earlier, self.vectors[new_nodes] @ self.vectors[new_nodes].T, -np.inf
            )
            candidates = np.hstack(
                [similarities[: len(new_nodes)], peer_similarities]
            ), np.hstack([entry_points[: len(new_nodes)], peers])
            layer[new_nodes] = self._diverse(
                *_top_k(beam_width, *candidates), layer.shape[1]
            )
            self._link_back(layer, new_nodes)

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each query to each node in its row, or -inf for `NONE`."""
        similarities = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes == NONE, -np.inf, similarities)

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search, expanding the nearest unexpanded nodes in each beam until none remain."""
        layer = self.layers[level]
        active = np.arange(len(queries))
        nodes = _pad_or_truncate(entry_points, beam_width)
        similarities, nodes = _top_k(beam_width, self._nearness(queries, nodes), nodes)
        is_unexpanded = nodes != NONE
        # The extra last column is the slot that NONE (-1) indexes.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active[:, None], nodes] = visited[:, NONE] = True
        while len(active := active[is_unexpanded[active].any(axis=1)]):
            rows, discovered = active[:, None], []
            for _ in range(min(_EXPANSIONS_PER_STEP, beam_width)):
                positions = is_unexpanded[active].argmax(axis=1)
                is_unexpanded[active, positions] = False
                neighbours = layer[nodes[active, positions]]
                discovered.append(np.where(visited[rows, neighbours], NONE, neighbours))
                visited[rows, neighbours] = True
            candidates = np.sort(np.hstack(discovered))
            candidates = candidates[:, (candidates != NONE).any(axis=0)]
            similarities[active], nodes[active], is_unexpanded[active] = _top_k(
                beam_width,
                np.hstack(
                    [similarities[active], self._nearness(queries[active], candidates)]
                ),
                np.hstack([nodes[active], candidates]),
                np.hstack([is_unexpanded[active], candidates != NONE]),
            )
        return nodes, similarities

    def _diverse(
        self, similarities: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic. Candidates must be sorted nearest first.

        A candidate closer to an already selected neighbour than to the node itself is only used to fill unused slots.
        This preserves links that lead out of a dense cluster.
        """
        vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            np.matmul(vectors, vectors.transpose(0, 2, 1)) > similarities[:, None, :]
        )
        is_pruned = candidates == NONE
        for i in range(candidates.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return _pad_or_truncate(
            np.take_along_axis(
                candidates, np.argsort(is_pruned, kind="stable"), axis=1
            ),
            max_neighbours,
        )

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links by reselecting each target's neighbours from its current ones and the incoming nodes."""
        sources, positions = np.nonzero(layer[new_nodes] != NONE)
        targets = layer[new_nodes][sources, positions]
        sources = new_nodes[sources]
        order = np.argsort(targets, kind="stable")
        offsets = np.append(np.flatnonzero(run_start_mask(targets[order])), len(order))
        targets = targets[order[offsets[:-1]]]
        counts = np.diff(offsets)
        incoming = np.full((len(targets), counts.max()), NONE, np.int32)
        incoming[offsets_to_segment_ids(offsets), concat_ranges(0, counts)] = sources[
            order
        ]
        for rows in np.array_split(
            np.argsort(counts), len(targets) // _SEARCH_BATCH_SIZE + 1
        ):
            candidates = np.hstack(
                [layer[targets[rows]], incoming[rows, : counts[rows].max()]]
            )
            similarities = self._nearness(self.vectors[targets[rows]], candidates)
            layer[targets[rows]] = self._diverse(
                *_top_k(candidates.shape[1], similarities, candidates), layer.shape[1]
            )


def build_graph(vectors: np.ndarray, links: int, beam_width: int) -> HnswGraph:
    """Build a graph from randomly ordered unit vectors, with `links` neighbours per node (twice that on layer 0)."""
    graph = HnswGraph(
        vectors,
        [
            np.full(shape, NONE, "<i4")
            for shape in _compute_layer_shapes(len(vectors), links)
        ],
    )
    num_inserted = 1
    while num_inserted < len(vectors):
        batch_end = min(
            2 * num_inserted, num_inserted + _SEARCH_BATCH_SIZE, len(vectors)
        )
        graph.insert(num_inserted, batch_end, beam_width)
        num_inserted = batch_end
    return graph


def from_flat(vectors: np.ndarray, neighbours: np.ndarray, links: int) -> HnswGraph:
    """Restore a graph from the output of `flat_neighbours`."""
    shapes = _compute_layer_shapes(len(vectors), links)
    flat_layers = np.split(
        neighbours, lengths_to_offsets(np.prod(shapes, axis=1))[1:-1]
    )
    return HnswGraph(
        vectors, [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]
    )


def _compute_layer_shapes(num_nodes: int, links: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * links)]
    while (num_nodes := num_nodes // links) > 1:
        shapes.append((num_nodes, links))
    return shapes


def _pad_or_truncate(nodes: np.ndarray, width: int) -> np.ndarray:
    """Resize each row to `width` by truncating it or padding it with `NONE`."""
    return np.pad(
        nodes[:, :width],
        ((0, 0), (0, max(width - nodes.shape[1], 0))),
        constant_values=NONE,
    )


def _top_k(
    k: int, similarities: np.ndarray, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return the top `k` similarities per row in descending order, and the matching entries of `aligned_arrays`."""
    flat_indices = (
        np.argsort(-similarities)[:, :k]
        + similarities.shape[1] * np.arange(len(similarities))[:, None]
    )
    return [values.take(flat_indices) for values in (similarities, *aligned_arrays)]
