"""Cover trees and dual-tree maximum inner product search (MIPS).

Runs within a single task, searching one block of queries against one block of data, both of bounded size.
"""

from collections.abc import Iterator

import numpy as np

from scoreloom.llm.words import concat_ranges

# Distances concentrate in high dimensions, so halving the radius would put every point in its own node.
BASE = 1.2
LEAF_POINTS = 64

# Scores are clipped to [-SCORE_LIMIT, SCORE_LIMIT].
SCORE_LIMIT = np.iinfo(np.int64).max

_NO_SCORE = np.iinfo(np.int64).min
_FIRST_BATCH_LEAVES = 8
_ROUNDING_SLACK = 1e-9


class CoverTree:
    """Cover tree stored as parallel arrays. A node's points all lie within ``radius`` of its ``centre`` point.

    A node's first child shares its centre (nesting). Child radii are at most ``1 / BASE`` of the parent's
    (covering), and child centres are more than that distance apart (separation).
    """

    def __init__(self, points: np.ndarray, leaf_points: int = LEAF_POINTS):
        self.integers = points
        self.points = points.astype(float)
        self.leaf_points = leaf_points
        self.norms = np.linalg.norm(self.points, axis=1)
        self.order = np.arange(len(points))
        nodes, node_stats = [(0, 0, len(points))], []
        for centre, start, size in nodes:
            members = self.order[start : start + size]
            distances = np.linalg.norm(
                self.points[members] - self.points[centre], axis=1
            )
            radius, first_child = distances.max(), len(nodes)
            if size > leaf_points and radius > 0:
                centres, nearest = self._net(centre, members, distances, radius / BASE)
                members[:] = members[np.argsort(nearest, kind="stable")]
                sizes = np.bincount(nearest)
                nodes.extend(zip(centres, start + np.cumsum(sizes) - sizes, sizes))
            node_stats.append(
                (
                    radius,
                    self.norms[members].max(),
                    first_child,
                    len(nodes) - first_child,
                )
            )
        self.centre, self.start, self.size = map(np.array, zip(*nodes))
        self.radius, self.longest, self.first_child, self.children = map(
            np.array, zip(*node_stats)
        )

    def _net(
        self, centre: int, members: np.ndarray, distances: np.ndarray, radius: float
    ) -> tuple[list, np.ndarray]:
        """Cover ``members`` within ``radius`` by farthest-first traversal. Return the centres and assignments."""
        points = self.points[members]
        centres = [centre]
        nearest = np.zeros(len(members), int)
        while distances[farthest := distances.argmax()] > radius:
            new_distances = np.linalg.norm(points - points[farthest], axis=1)
            nearest[new_distances < distances] = len(centres)
            distances = np.minimum(distances, new_distances)
            centres.append(members[farthest])
        return centres, nearest

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.children[nodes])

    def batches_of_children(self, node: int) -> list[np.ndarray]:
        """Return one batch per internal child, and group leaves (often singletons) to about ``leaf_points`` points."""
        children = self.children_of(np.array([node]))
        internal_nodes = children[self.children[children] > 0]
        leaves = children[self.children[children] == 0]
        batch_ids = (np.cumsum(self.size[leaves]) - 1) // self.leaf_points
        return [
            *internal_nodes[:, None],
            *(leaves[batch_ids == batch_id] for batch_id in np.unique(batch_ids)),
        ]


class DualTreeSearch:
    """Branch-and-bound top-k search that traverses the query tree with a frontier of candidate data nodes.

    ``floor`` is a lower bound on each query's k-th best score. A node pair is pruned when the upper bound from
    the covering radii is below the minimum ``floor`` of the node's queries. Ties are never pruned.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: CoverTree,
        ids: np.ndarray,
        data: CoverTree,
        k: int,
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.ids = ids
        self.data = data
        self.k = k
        self.floor = np.full(len(query_ids), _NO_SCORE)
        self.scored_pairs = 0
        self._floats_are_exact = queries.norms.max() * data.norms.max() < 2**52

    def _products(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using arbitrary-precision integers for pairs that could overflow int64."""
        if self._floats_are_exact:
            return (self.queries.points[query_idx] @ self.data.points[points].T).astype(
                np.int64
            )
        left = self.queries.integers[query_idx]
        right = self.data.integers[points]
        products = left @ right.T
        unsafe = (
            np.outer(self.queries.norms[query_idx], self.data.norms[points]) >= 2**62
        )
        for row in np.flatnonzero(unsafe.any(axis=1)):
            exact_products = right[unsafe[row]].astype(object) @ left[row].astype(
                object
            )
            products[row, unsafe[row]] = np.clip(
                exact_products, -SCORE_LIMIT, SCORE_LIMIT
            )
        return products

    def _scores(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        scores = self._products(query_idx, points)
        scores[self.query_ids[query_idx, None] == self.ids[points]] = _NO_SCORE
        self.scored_pairs += scores.size
        return scores

    def _raise_floors(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Update the lower bounds and return each query's top-k scores. Scores must come from distinct points."""
        if scores.shape[1] < self.k:
            return scores
        top_scores = np.partition(scores, -self.k, axis=1)[:, -self.k :]
        self.floor[query_idx] = np.maximum(self.floor[query_idx], top_scores[:, 0])
        return top_scores

    def _bounds(
        self, centres: np.ndarray, radius: float, frontier: np.ndarray
    ) -> np.ndarray:
        """Return upper bounds on the score between queries within ``radius`` of each centre and each data node."""
        data = self.data
        data_idx = self.data.centre[frontier]
        norms = self.queries.norms[centres, None]
        norm_bound = (norms + radius) * (data.norms[data_idx] + data.radius[frontier])
        ball_bound = (
            self.queries.points[centres] @ data.points[data_idx].T
            + norm_bound
            - norms * data.norms[data_idx]
        )
        bounds = (
            np.minimum(ball_bound, (norms + radius) * data.longest[frontier])
            + _ROUNDING_SLACK * norm_bound
        )
        return np.maximum(bounds, -SCORE_LIMIT)

    def _survivors(
        self, node: int, query_idx: np.ndarray, frontier: np.ndarray
    ) -> np.ndarray:
        """Prune the frontier for a query node, returning the remaining data nodes by descending bound margin.

        Queries in a leaf are treated as the last tree level: nodes of radius 0, each with its own lower bound.
        """
        if self.queries.children[node]:
            bounds = self._bounds(
                self.queries.centre[[node]], self.queries.radius[node], frontier
            )
            margins = bounds[0] - self.floor[query_idx].min()
        else:
            margins = (
                self._bounds(query_idx, 0, frontier) - self.floor[query_idx, None]
            ).max(axis=0)
        order = np.argsort(-margins)
        return frontier[order[margins[order] >= 0]]

    def _descend_data(
        self, node: int, query_idx: np.ndarray, frontier: np.ndarray
    ) -> np.ndarray:
        """Expand data nodes whose radius is at least the query node's. For a query leaf, expand down to the leaves."""
        query_radius = self.queries.radius[node] if self.queries.children[node] else 0
        while True:
            frontier = self._survivors(node, query_idx, frontier)
            expand_mask = (self.data.children[frontier] > 0) & (
                self.data.radius[frontier] >= query_radius
            )
            if not expand_mask.any():
                return frontier
            frontier = np.concatenate(
                [frontier[~expand_mask], self.data.children_of(frontier[expand_mask])]
            )
            self._raise_floors(
                query_idx, self._scores(query_idx, self.data.centre[frontier])
            )

    def _score_leaves(
        self, node: int, query_idx: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return (query id, id, score) rows for a query leaf, scoring in growing batches and pruning after each."""
        top_scores = np.empty((len(query_idx), 0), np.int64)
        hits = []
        batch_size = _FIRST_BATCH_LEAVES
        while len(leaves):
            points = self.data.members(leaves[:batch_size])
            scores = self._scores(query_idx, points)
            top_scores = self._raise_floors(query_idx, np.hstack([top_scores, scores]))
            row, col = np.nonzero(
                (scores >= self.floor[query_idx, None]) & (scores > _NO_SCORE)
            )
            hits.append(
                np.column_stack(
                    [
                        self.query_ids[query_idx[row]],
                        self.ids[points[col]],
                        scores[row, col],
                    ]
                )
            )
            leaves = self._survivors(node, query_idx, leaves[batch_size:])
            batch_size = 4 * batch_size
        matches = np.concatenate(hits)
        matches = matches[np.lexsort((matches[:, 1], -matches[:, 2], matches[:, 0]))]
        return matches[
            np.arange(len(matches)) - np.searchsorted(matches[:, 0], matches[:, 0])
            < self.k
        ]

    def matches(self) -> Iterator[np.ndarray]:
        """Yield each query's top-k matches by leaf batch, excluding self-matches and breaking ties by lowest id."""
        root = np.zeros(1, int)
        stack = [(root, root)]
        while stack:
            nodes, frontier = stack.pop()
            node, query_idx = nodes[0], self.queries.members(nodes)
            frontier = self._descend_data(node, query_idx, frontier)
            if self.queries.children[node]:
                stack.extend(
                    (batch, frontier)
                    for batch in self.queries.batches_of_children(node)
                )
            else:
                yield self._score_leaves(node, query_idx, frontier)
