"""The in-memory part of a vector index: balanced centroids and a graph for nearest-centroid search.

All points are L2-normalized. Distances are squared Euclidean, which gives the same ranking as cosine distance.
"""

from collections.abc import Iterator

import numpy as np

GRAPH_NEIGHBOURS = 16
BEAM_WIDTH = 32
REFINEMENT_ITERATIONS = 3

# Maximum number of array elements in one chunk of a search or matrix multiplication.
_MAX_CHUNK_ELEMENTS = 4_000_000


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def brute_force_knn(points: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the unordered indices of each point's ``k`` nearest candidates, using brute-force search."""
    k = min(k, len(candidates))
    cosine_chunks = (
        points[chunk] @ candidates.T
        for chunk in _chunk_slices(len(points), len(candidates))
    )
    if k == 1:
        return np.concatenate(
            [cosines.argmax(axis=1, keepdims=True) for cosines in cosine_chunks]
        )
    return np.concatenate(
        [
            np.argpartition(-cosines, k - 1, axis=1)[:, :k].copy()
            for cosines in cosine_chunks
        ]
    )


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Build equal-sized clusters with bisecting k-means, then refine the centroids with a few Lloyd iterations."""
    assignments = np.empty(len(points), np.int64)
    for cluster_id, members in enumerate(
        _bisect(points, np.arange(len(points)), n_clusters, rng)
    ):
        assignments[members] = cluster_id
    for _ in range(REFINEMENT_ITERATIONS):
        assignments = brute_force_knn(
            points, _compute_centroids(points, assignments), 1
        )[:, 0]
    return _compute_centroids(points, assignments)


class CentroidGraph:
    """A k-NN graph of centroids, with skip links at index offsets 1, 4, 16, ... to keep every node reachable."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, size = centroids, len(centroids)
        skip_links = (
            np.arange(size)[:, None] + 4 ** np.arange((size.bit_length() + 1) // 2)
        ) % size
        self._links = np.hstack(
            [brute_force_knn(centroids, centroids, GRAPH_NEIGHBOURS + 1), skip_links]
        ).astype(np.int32)

    def homes(
        self, points: np.ndarray, ratio: float, max_replicas: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, posting list) assignments: the nearest list, plus others within ``ratio`` times its distance.

        Skip a centroid that is closer to an already selected centroid than to the point, since a query that probes
        one of the two lists will likely probe the other.
        """
        nodes, distances = self._nearest(points, BEAM_WIDTH)
        is_selected = np.zeros(nodes.shape, bool)
        for chunk in _chunk_slices(len(points), nodes.shape[1] * points.shape[1]):
            candidates = self.centroids[nodes[chunk]]
            pairwise_dists = 2 - 2 * candidates @ candidates.transpose(0, 2, 1)
            dists = distances[chunk]
            mask = is_selected[chunk]
            for rank in range(nodes.shape[1]):
                is_pruned = (mask & (pairwise_dists[:, rank] < dists[:, [rank]])).any(
                    axis=1
                )
                mask[:, rank] = (
                    (dists[:, rank] <= ratio * dists[:, 0])
                    & ~is_pruned
                    & (mask.sum(axis=1) < max_replicas)
                )
        return np.nonzero(is_selected)[0], nodes[is_selected]

    def probes(
        self, points: np.ndarray, ratio: float, min_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, posting list) index pairs selected by ``reads``."""
        return np.nonzero(self.reads(points, ratio, min_probes))

    def reads(self, points: np.ndarray, ratio: float, min_probes: int) -> np.ndarray:
        """Return a mask of the posting lists to probe for each point.

        Select the ``min_probes`` nearest lists and all lists within ``ratio`` times the nearest distance. The beam
        widens until it extends well past that radius, so the number of probes is unbounded. A beam entirely within
        the radius may need to traverse most of the graph, so it falls back to a brute-force scan of all centroids.
        """
        probe_mask = np.zeros((len(points), len(self.centroids)), bool)
        pending = np.arange(len(points))
        beam_width = max(BEAM_WIDTH, 2 * min_probes)
        while len(pending):
            next_pending = []
            for chunk in _chunk_slices(len(pending), len(self.centroids)):
                point_ids = pending[chunk]
                nodes, distances = self.search(points[point_ids], beam_width)
                should_probe = (distances <= ratio * distances[:, :1]) | (
                    np.arange(nodes.shape[1]) < min_probes
                )
                is_done = (2 * should_probe.sum(axis=1) <= beam_width) | (
                    beam_width >= len(self.centroids)
                )
                probe_mask[point_ids[is_done, None], nodes[is_done]] = should_probe[
                    is_done
                ]

                needs_full_scan = should_probe.all(axis=1) & ~is_done
                all_dists = cosine_to_distance(
                    points[point_ids[needs_full_scan]] @ self.centroids.T
                )
                probe_mask[point_ids[needs_full_scan]] = (
                    all_dists <= ratio * all_dists.min(axis=1, keepdims=True)
                )
                probe_mask[
                    point_ids[needs_full_scan, None],
                    nodes[needs_full_scan, :min_probes],
                ] = True
                next_pending.append(point_ids[~is_done & ~needs_full_scan])
            pending = np.concatenate(next_pending)
            beam_width = 4 * beam_width
        return probe_mask

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's approximate nearest centroids and distances, nearest first, using beam search."""
        beam_width = min(beam_width, len(self.centroids))
        elements_per_row = max(
            len(self.centroids),
            min(beam_width * self._links.shape[1] // 4, len(self.centroids))
            * points.shape[1],
        )
        beams = [
            self._beam_search(points[chunk], beam_width)
            for chunk in _chunk_slices(len(points), elements_per_row)
        ]
        return tuple(map(np.concatenate, zip(*beams)))

    def _nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's exact ``k`` nearest centroids and distances, nearest first."""
        size = len(self.centroids)
        k = min(k, len(self.centroids))
        results = []
        for chunk in _chunk_slices(len(points), size):
            cosines = points[chunk] @ self.centroids.T
            # At least ``k`` blocks contain a centroid that meets the threshold, so lower scores need not be sorted.
            block_maxima = np.maximum.reduceat(
                cosines, np.arange(0, size, max(size // (2 * k), 1)), axis=1
            )
            threshold = np.sort(block_maxima, axis=1)[:, [-k]]
            point_ids, node_ids = np.divmod(np.flatnonzero(cosines >= threshold), size)
            candidate_cosines = cosines[point_ids, node_ids]
            starts = np.searchsorted(point_ids, np.arange(len(cosines)))
            top_k = np.argsort(4.0 * point_ids - candidate_cosines)[
                starts[:, None] + np.arange(k)
            ]
            results.append(
                (node_ids[top_k], cosine_to_distance(candidate_cosines[top_k]))
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _beam_search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search, expanding the best unexpanded nodes a quarter of the beam at a time."""
        entry_nodes = np.arange(beam_width) * len(self.centroids) // beam_width
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, entry_nodes] = True
        nodes = np.tile(entry_nodes, (len(points), 1))
        cosines = points @ self.centroids[entry_nodes].T
        is_open = np.ones(nodes.shape, bool)
        while len(rows := np.flatnonzero(is_open.any(axis=1))):
            row_idx = rows[:, None]
            to_expand = np.argsort(
                np.where(is_open[rows], -cosines[rows], np.inf), axis=1
            )[:, : max(beam_width // 4, 1)]
            is_open[row_idx, to_expand] = False
            neighbours = np.sort(
                self._links[nodes[row_idx, to_expand]].reshape(len(rows), -1), axis=1
            )
            is_new = ~visited[row_idx, neighbours] & (
                np.diff(neighbours, axis=1, prepend=-1) > 0
            )
            point_ids = rows[np.nonzero(is_new)[0]]
            node_ids = neighbours[is_new]
            visited[point_ids, node_ids] = True
            neighbour_cosines = np.full(neighbours.shape, -np.inf, np.float32)
            neighbour_cosines[is_new] = np.einsum(
                "ij,ij->i", points[point_ids], self.centroids[node_ids]
            )

            top_k = np.argsort(-np.hstack([cosines[rows], neighbour_cosines]), axis=1)[
                :, :beam_width
            ]
            for beam, new_values in (
                (nodes, neighbours),
                (cosines, neighbour_cosines),
                (is_open, is_new),
            ):
                beam[rows] = np.take_along_axis(
                    np.hstack([beam[rows], new_values]), top_k, axis=1
                )
        return nodes, cosine_to_distance(cosines)


def cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to squared Euclidean distance, clamped above zero so distance ratios are defined."""
    return np.maximum(2 - 2 * cosines, 1e-6)


def _bisect(
    points: np.ndarray, members: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    if n_clusters == 1:
        yield members
        return
    cluster_points = points[members]
    split_idx = len(members) * (n_clusters // 2) // n_clusters
    direction = np.subtract(
        *cluster_points[rng.choice(len(cluster_points), 2, replace=False)]
    )
    for _ in range(REFINEMENT_ITERATIONS + 1):
        order = np.argsort(cluster_points @ direction)
        direction = cluster_points[order[split_idx:]].mean(axis=0) - cluster_points[
            order[:split_idx]
        ].mean(axis=0)
    yield from _bisect(points, members[order[:split_idx]], n_clusters // 2, rng)
    yield from _bisect(
        points, members[order[split_idx:]], n_clusters - n_clusters // 2, rng
    )


def _compute_centroids(points: np.ndarray, assignments: np.ndarray) -> np.ndarray:
    """Return the normalized mean of each non-empty cluster, falling back to its first point if the mean is zero."""
    order = np.argsort(assignments, kind="stable")
    starts = np.flatnonzero(np.diff(assignments[order], prepend=-1))
    totals = np.add.reduceat(points[order], starts)
    return l2_normalize(
        np.where(totals.any(axis=1, keepdims=True), totals, points[order[starts]])
    )


def _chunk_slices(n_rows: int, elements_per_row: int) -> Iterator[slice]:
    chunk_size = max(_MAX_CHUNK_ELEMENTS // elements_per_row, 1)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))
