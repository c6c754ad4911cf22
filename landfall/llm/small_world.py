"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Searches and insertions are batched so that the inner loops are vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

from landfall.llm.arrays import run_offsets, run_ids, run_starts

NO_NODE = -1

# Target number of vector components per batch, which bounds the memory used by each step.
_COMPONENTS_PER_BATCH = 1 << 14
_EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class Graph:
    """HNSW graph of unit `vectors`, ordered by descending level so node 0 is the entry point.

    `neighbours[offsets[n]:offsets[n + 1]]` is the adjacency list of node n: `2 * degree` slots for
    the bottom layer, then `degree` for each higher layer it belongs to. Unused slots hold NO_NODE.
    """

    vectors: np.ndarray
    offsets: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from one or more vectors, whose order must be independent of value."""
        samples = np.random.default_rng(0).exponential(size=len(vectors))
        levels = np.sort((samples / np.log(degree)).astype(np.int64))[::-1]
        offsets = run_offsets((levels + 2) * degree)
        graph = cls(vectors, offsets, np.full(offsets[-1], NO_NODE, np.int32), degree)
        start = 1
        while start < len(vectors):
            # Nodes in a batch cannot link to each other, so keep it small relative to the graph.
            size = min(1 + start // 8, graph.batch_size, len(vectors) - start)
            graph._insert(
                np.arange(start, start + size), levels[start : start + size], beam
            )
            start += size
        return graph

    @property
    def batch_size(self) -> int:
        return int(np.clip(_COMPONENTS_PER_BATCH // self.vectors.shape[1], 16, 256))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to `beam` approximate nearest neighbours per unit vector, NO_NODE-padded."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in self._layers():
            nearest = self._search_layer(
                queries, nearest, layer, beam if layer == 0 else 1
            )
        return nearest

    def _layers(self) -> range:
        return range(self.offsets[1] // self.degree - 2, -1, -1)

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        first_slot = (layer + 1) * self.degree if layer else 0
        return self.offsets[nodes, None] + np.arange(
            first_slot, (layer + 2) * self.degree
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _search_layer(
        self, queries: np.ndarray, nodes: np.ndarray, layer: int, beam: int
    ) -> np.ndarray:
        """Run a best-first search of one layer until each query's top `beam` nodes are expanded."""
        rows = np.arange(len(queries))[:, None]
        # The extra column is for the NO_NODE sentinel.
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[rows, nodes] = visited[:, NO_NODE] = True
        cosines = self._cosines(queries, nodes)
        frontier = nodes != NO_NODE
        while frontier.any():
            discovered = []
            for column in np.argsort(~frontier, axis=1, kind="stable").T[
                :_EXPANSIONS_PER_STEP
            ]:
                best = rows[:, 0], column
                neighbours = self.neighbours.take(
                    self._slots(nodes[best], layer), mode="clip"
                )
                neighbours[visited[rows, neighbours] | ~frontier[best][:, None]] = (
                    NO_NODE
                )
                visited[rows, neighbours], frontier[best] = True, False
                discovered.append(neighbours)
            candidates = _compact_rows(np.hstack(discovered))
            cosines = np.hstack([cosines, self._cosines(queries, candidates)])
            top_k = rows, np.argsort(-cosines, axis=1, kind="stable")[:, :beam]
            nodes = np.hstack([nodes, candidates])[top_k]
            cosines = cosines[top_k]
            frontier = np.hstack([frontier, candidates != NO_NODE])[top_k]
        return nodes

    def _insert(self, nodes: np.ndarray, levels: np.ndarray, beam: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in self._layers():
            in_layer = levels >= layer
            nearest = self._search_layer(
                self.vectors[nodes], nearest, layer, beam if in_layer[0] else 1
            )
            if in_layer[0]:
                selected = self._diverse(
                    nodes[in_layer], nearest[in_layer], self.degree
                )
                self.neighbours[
                    self._slots(nodes[in_layer], layer)[:, : selected.shape[1]]
                ] = selected
                self._link_back(nodes[in_layer], selected, layer)

    def _link_back(self, sources: np.ndarray, selected: np.ndarray, layer: int) -> None:
        """Add reverse edges from `selected` to `sources`, pruning adjacency lists that overflow."""
        rows, columns = np.nonzero(selected != NO_NODE)
        by_target = np.argsort(selected[rows, columns], kind="stable")
        targets = selected[rows, columns][by_target]
        sources = sources[rows][by_target]
        starts = run_starts(targets)
        counts = np.diff(starts, append=len(targets))
        target_rows = run_ids(counts)
        incoming = np.full((len(starts), counts.max()), NO_NODE, np.int32)
        incoming[target_rows, np.arange(len(target_rows)) - starts[target_rows]] = (
            sources
        )
        targets = targets[starts]
        slots = self._slots(targets, layer)
        max_degree = slots.shape[1]
        links = -np.sort(-np.hstack([self.neighbours[slots], incoming]), axis=1)
        overflow_rows = np.flatnonzero(links[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), self.batch_size):
            batch = overflow_rows[start : start + self.batch_size]
            links[batch, :max_degree] = self._diverse(
                targets[batch], _compact_rows(links[batch]), max_degree
            )
        self.neighbours[slots] = links[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to `count` neighbours per node using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the node rank last. This
        preserves edges leaving a dense cluster, whose members would otherwise fill every slot.
        """
        rows = np.arange(len(nodes))[:, None]
        cosines = self._cosines(self.vectors[nodes], candidates)
        by_similarity = rows, np.argsort(-cosines, axis=1, kind="stable")
        candidates = candidates[by_similarity]
        cosines = cosines[by_similarity]
        vectors = self.vectors.take(candidates, axis=0)
        dominates = np.matmul(vectors, vectors.transpose(0, 2, 1)) > cosines[:, None, :]
        pruned = candidates == NO_NODE
        for column in range(candidates.shape[1] - 1):
            pruned[:, column + 1 :] |= (
                dominates[:, column, column + 1 :] & ~pruned[:, column, None]
            )
        return candidates[rows, np.argsort(pruned, axis=1, kind="stable")[:, :count]]


def _compact_rows(nodes: np.ndarray) -> np.ndarray:
    """Sort each row in descending order and drop columns that hold only NO_NODE padding."""
    return -np.sort(-nodes, axis=1)[:, : (nodes != NO_NODE).sum(axis=1).max()]
