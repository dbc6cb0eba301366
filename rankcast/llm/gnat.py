"""Geometric near-neighbour access tree (GNAT) for inner product search.

An extra coordinate lifts all indexed vectors onto a sphere. A query's distance to them then
decreases as its inner product increases, so a score range maps to an annulus around the query. Each
node assigns its vectors to the nearest of several split points, and each split point stores the
range of its distances to every subtree. By the triangle inequality, this bounds the distance from a
query to a subtree, and subtrees that can't intersect the annulus are pruned. Leaves are scored
exactly.
"""

from typing import NamedTuple

import numpy as np

from rankcast.llm.words import expand_group_indices, find_run_starts

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# Annuli are widened by this fraction of the sphere's radius, far above distance rounding error.
_TOLERANCE = 1e-5

# float64 represents every integer up to this limit exactly.
_FLOAT64_EXACT_LIMIT = 2**52


class VectorSpace(NamedTuple):
    """Integer vectors with up to ``dimensions`` components and a norm of at most ``radius``."""

    dimensions: int
    radius: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        height = np.sqrt(np.maximum(self.radius**2 - squared_norms(vectors), 0))
        return np.column_stack([vectors, height])

    def level(self, queries: np.ndarray) -> np.ndarray:
        """Scale queries onto the sphere's equator, where distances are most discriminative."""
        scaled = queries * self._stretch(squared_norms(queries))[:, None]
        return np.column_stack([scaled, np.zeros(len(queries))])

    def annuli(
        self, sq_norms: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Convert score ranges to inner and outer radii, given the queries' squared norms."""
        scale = self._stretch(sq_norms)
        sq_radii = (
            scale**2 * sq_norms + self.radius**2 - 2 * scale * np.stack([high, low])
        )
        return np.sqrt(np.maximum(sq_radii, 0)) + self.radius * np.array(
            [[-_TOLERANCE], [_TOLERANCE]]
        )

    def _stretch(self, sq_norms: np.ndarray) -> np.ndarray:
        return self.radius / np.sqrt(np.maximum(sq_norms, 1))


class DistanceBounds(NamedTuple):
    """Per query and subtree, the split point distance and bounds on the distance to its rows."""

    split: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def meets(self, annuli: np.ndarray) -> np.ndarray:
        inner, outer = annuli[:, :, None]
        return (self.least <= outer) & (self.most >= inner)

    def likeliest(self, annuli: np.ndarray) -> np.ndarray:
        """Return the subtree closest to each annulus's inner radius, where scores are highest."""
        return np.where(
            self.meets(annuli), abs(self.split - annuli[0, :, None]), np.inf
        ).argmin(1)


class Splits(NamedTuple):
    """Distances from point ``i`` to subtree ``j`` span ``nearest[i, j]`` to ``furthest[i, j]``."""

    points: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray

    def reach(self, queries: np.ndarray) -> DistanceBounds:
        distances = pairwise_distances(queries, self.points)
        lower = np.zeros(distances.shape)
        upper = np.full(distances.shape, np.inf)
        for split_dist, nearest, furthest in zip(
            distances.T[:, :, None], self.nearest, self.furthest
        ):
            lower = np.maximum(
                lower, np.maximum(nearest - split_dist, split_dist - furthest)
            )
            upper = np.minimum(upper, split_dist + furthest)
        return DistanceBounds(distances, lower, upper)


class Node(NamedTuple):
    """An internal node. Each subtree is another node or a leaf (an array of vector indices)."""

    splits: Splits
    subtrees: list


class LabelledVectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(1)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        squared_norms(left)[:, None] + squared_norms(right) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct points, each the farthest from those already selected."""
    selected = []
    min_sq_distances = np.full(len(points), np.inf)
    while len(selected) < count and min_sq_distances.max() > 0:
        selected.append(min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances, squared_norms(points - points[selected[-1]])
        )
    return points[selected]


def build_subtree(
    lifted: np.ndarray, row_indices: np.ndarray, fanout: int, leaf_size: int
) -> Node | np.ndarray:
    """Build the subtree for ``row_indices``, assigning inseparable duplicates round-robin."""
    if len(row_indices) <= leaf_size:
        return row_indices
    vectors = lifted[row_indices]
    num_splits = min(fanout, -(-len(row_indices) // leaf_size))
    points = sample_farthest_points(
        vectors[:: max(len(vectors) // (3 * num_splits), 1)], num_splits
    )
    assignments = pairwise_distances(vectors, points).argmin(1)
    if np.bincount(assignments).max() > 0.9 * len(vectors):
        points, assignments = vectors[:num_splits], np.arange(len(vectors)) % num_splits
    masks = [assignments == child_idx for child_idx in np.unique(assignments)]
    points = points[np.unique(assignments)]
    distances = pairwise_distances(points, vectors)
    ranges = (
        np.stack([agg(distances[:, mask], 1) for mask in masks], 1)
        for agg in (np.min, np.max)
    )
    subtrees = [
        build_subtree(lifted, row_indices[mask], fanout, leaf_size) for mask in masks
    ]
    return Node(Splits(points, *ranges), subtrees)


class TopKRangeSearch:
    """Batched search for each query's top ``count`` rows scoring from ``low`` to ``high``.

    Rows are ranked by descending score, then ascending id. Only rows with the query's label are
    eligible, or only those with another label if ``same_label`` is false. The query's own id is
    always excluded. Once a query has ``count`` results, the lowest score among them becomes its new
    ``low``, which narrows its annulus.
    """

    def __init__(
        self,
        space: VectorSpace,
        rows: LabelledVectors,
        queries: LabelledVectors,
        window: tuple[np.ndarray, np.ndarray],
        count: int,
        same_label: bool,
    ):
        self._space = space
        self._rows = rows
        self._queries = queries
        self._same_label = same_label
        self._low = window[0].copy()
        self._high = window[1]
        self._squares = squared_norms(queries.vectors)
        max_score = space.radius * np.sqrt(self._squares.max())
        self._number = np.float64 if max_score < _FLOAT64_EXACT_LIMIT else np.int64
        self.scores = np.full((len(queries.ids), count), LOWEST)
        self.ids = np.full((len(queries.ids), count), HIGHEST)
        self.compared = 0

    def visit(self, tree: Node | np.ndarray, query_indices: np.ndarray) -> None:
        """Search each query's most promising subtree first, then any that can't be pruned."""
        if not isinstance(tree, Node):
            self._score_leaf(tree, query_indices)
            return
        bounds = tree.splits.reach(
            self._space.level(self._queries.vectors[query_indices])
        )
        is_best_child = bounds.likeliest(self._annuli(query_indices))[:, None] == range(
            len(tree.subtrees)
        )
        for visit_mask in (is_best_child, ~is_best_child):
            for child_idx in np.flatnonzero(visit_mask.any(0)):
                child_queries = query_indices[
                    (visit_mask & bounds.meets(self._annuli(query_indices)))[
                        :, child_idx
                    ]
                ]
                if len(child_queries):
                    self.visit(tree.subtrees[child_idx], child_queries)

    def _annuli(self, query_indices: np.ndarray) -> np.ndarray:
        return self._space.annuli(
            self._squares[query_indices],
            self._low[query_indices],
            self._high[query_indices],
        )

    def _score_leaf(self, row_indices: np.ndarray, query_indices: np.ndarray) -> None:
        leaf = LabelledVectors(*(column[row_indices] for column in self._rows))
        ids, labels, vectors = (column[query_indices] for column in self._queries)
        scores = vectors.astype(self._number) @ leaf.vectors.T.astype(self._number)
        scores = scores.astype(np.int64)
        low = self._low[query_indices, None]
        self.compared += scores.size
        last_id = self.ids[query_indices, -1:]
        is_candidate = (scores > low) | ((scores == low) & (leaf.ids <= last_id))
        is_candidate &= (scores <= self._high[query_indices, None]) & (
            leaf.ids != ids[:, None]
        )
        query_pos, leaf_pos = np.nonzero(
            is_candidate & ((leaf.labels == labels[:, None]) == self._same_label)
        )
        if len(query_pos):
            self._keep_best(
                query_indices[query_pos],
                scores[query_pos, leaf_pos],
                leaf.ids[leaf_pos],
            )

    def _keep_best(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        count = self.ids.shape[1]
        updated_queries = query_indices[find_run_starts(query_indices)]
        query_indices = np.concatenate(
            [query_indices, np.repeat(updated_queries, count)]
        )
        scores = np.concatenate([scores, self.scores[updated_queries].ravel()])
        ids = np.concatenate([ids, self.ids[updated_queries].ravel()])
        order = np.lexsort((ids, ~scores, query_indices))
        _, ranks = expand_group_indices(
            np.diff(find_run_starts(query_indices[order]), append=len(order))
        )
        top_indices = order[ranks < count].reshape(-1, count)
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )
        self._low[updated_queries] = np.maximum(
            self._low[updated_queries], self.scores[updated_queries, -1]
        )
