"""A vantage-point tree over one shard's vectors, with batched nearest neighbour search.

Uses Euclidean distance between unit vectors, which ranks neighbours the same way as cosine
similarity and satisfies the triangle inequality.
"""

from dataclasses import dataclass, fields
from io import BytesIO

import numpy as np

from straintrace.llm.batches import lengths_to_offsets, concat_ranges

LEAF_SIZE = 128
# Floating-point tolerances, so that neither pruning nor prefiltering drops a tied candidate.
DISTANCE_SLACK, COSINE_SLACK = 1e-6, 1e-12


def cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity of `a` and `b`; equal rows give bit-identical results."""
    return (a * b).sum(axis=1) / (
        np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1))
    )


@dataclass(frozen=True)
class VantageTree:
    """An array-backed complete binary tree: node `n` has children `2n` (inside) and `2n + 1`.

    Duplicate vectors share one point, whose ids are `ids[id_offsets[p] : id_offsets[p + 1]]` in
    ascending order. Leaf `l` holds the points `leaf_points[leaf_offsets[l] : leaf_offsets[l + 1]]`.
    """

    points: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray
    vantage: np.ndarray
    radius: np.ndarray
    leaf_points: np.ndarray
    leaf_offsets: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, seed: int) -> "VantageTree":
        """Split at the median distance from a random vantage point until leaves fit `LEAF_SIZE`."""
        points, inverse_idx = np.unique(vectors, axis=0, return_inverse=True)
        unit_points = _l2_normalize(_rescale(points))
        rng = np.random.default_rng(seed)
        level = [np.arange(len(points))]
        vantage = [0]
        radius = [0.0]
        while max(map(len, level)) > LEAF_SIZE:
            next_level = []
            for members in level:
                vantage.append(rng.choice(members))
                distance = _chord_distance(
                    unit_points[members] @ unit_points[vantage[-1]]
                )
                order = np.argsort(distance, kind="stable")
                mid = len(members) // 2
                radius.append(distance[order[mid]])
                next_level += [members[order[:mid]], members[order[mid:]]]
            level = next_level
        return cls(
            points,
            ids[np.lexsort((ids, inverse_idx))],
            lengths_to_offsets(np.bincount(inverse_idx)),
            np.array(vantage),
            np.array(radius),
            np.concatenate(level),
            lengths_to_offsets(list(map(len, level))),
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree to NumPy's `.npz` format."""
        stream = BytesIO()
        np.savez(
            stream, **{field.name: getattr(self, field.name) for field in fields(self)}
        )
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "VantageTree":
        """Deserialize a tree written by `to_bytes`."""
        return cls(**np.load(BytesIO(data)))


class TreeSearch:
    """A k-nearest-neighbour search of one tree for a block of queries.

    A branch is pruned if its triangle-inequality lower bound exceeds the current k-th neighbour's
    distance divided by `relaxation`. `compared` counts the query-point pairs evaluated.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self.tree = tree
        self.query_ids = ids
        self.relaxation = relaxation
        self.queries = _rescale(vectors)
        self.points = _rescale(tree.points)
        self.unit_queries, self.unit_points = _l2_normalize(
            self.queries
        ), _l2_normalize(self.points)
        self.scores = np.full((len(ids), k), -np.inf)
        self.neighbours = np.zeros((len(ids), k), np.int64)
        self.compared = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbour ids and cosine similarities as parallel arrays."""
        query_leaves = self._home_leaves()
        # Scan each query's own leaf first to get an initial distance bound for pruning.
        for leaf in np.unique(query_leaves):
            self._scan(leaf, np.flatnonzero(query_leaves == leaf))
        stack = [(1, np.arange(len(query_leaves)), np.zeros(len(query_leaves)))]
        while stack:
            node, active_idx, lower_bound = stack.pop()
            kth_score = self.scores[active_idx, -1]
            search_radius = np.where(
                kth_score > -np.inf,
                _chord_distance(kth_score) / self.relaxation,
                np.inf,
            )
            in_range = lower_bound <= search_radius + DISTANCE_SLACK
            active_idx = active_idx[in_range]
            lower_bound = lower_bound[in_range]
            if node >= len(self.tree.vantage):
                self._scan(node, active_idx[query_leaves[active_idx] != node])
            elif len(active_idx):
                centre = self.unit_points[self.tree.vantage[node]]
                margin = (
                    _chord_distance(self.unit_queries[active_idx] @ centre)
                    - self.tree.radius[node]
                )
                stack.append(
                    (2 * node + 1, active_idx, np.maximum(lower_bound, -margin))
                )
                stack.append((2 * node, active_idx, np.maximum(lower_bound, margin)))
        rows, ranks = np.nonzero(self.scores > -np.inf)
        return (
            self.query_ids[rows],
            self.neighbours[rows, ranks],
            self.scores[rows, ranks],
        )

    def _home_leaves(self) -> np.ndarray:
        node = np.ones(len(self.query_ids), np.int64)
        for _ in range(len(self.tree.vantage).bit_length() - 1):
            centres = self.unit_points[self.tree.vantage[node]]
            distance = _chord_distance((self.unit_queries * centres).sum(axis=1))
            node = 2 * node + (distance >= self.tree.radius[node])
        return node

    def _scan(self, node: int, active_idx: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then compute exact scores for the candidates."""
        tree, k = self.tree, self.scores.shape[1]
        leaf = node - len(tree.vantage)
        members = tree.leaf_points[
            tree.leaf_offsets[leaf] : tree.leaf_offsets[leaf + 1]
        ]
        approx_scores = self.unit_queries[active_idx] @ self.unit_points[members].T
        self.compared += approx_scores.size
        threshold = self.scores[active_idx, -1]
        if len(members) > k and (is_unset := threshold == -np.inf).any():
            threshold[is_unset] = np.partition(approx_scores[is_unset], -k - 1, axis=1)[
                :, -k - 1
            ]
        rows, columns = np.nonzero(approx_scores >= threshold[:, None] - COSINE_SLACK)
        query_idx = active_idx[rows]
        point_idx = members[columns]
        scores = cosine_similarities(self.queries[query_idx], self.points[point_idx])
        # Among duplicate vectors only the k lowest ids can rank, plus one in case of a self-match.
        n_copies = np.minimum(
            tree.id_offsets[point_idx + 1] - tree.id_offsets[point_idx], k + 1
        )
        neighbour_ids = tree.ids[concat_ranges(tree.id_offsets[point_idx], n_copies)]
        query_idx = np.repeat(query_idx, n_copies)
        scores = np.repeat(scores, n_copies)
        not_self = neighbour_ids != self.query_ids[query_idx]
        self._admit(query_idx[not_self], neighbour_ids[not_self], scores[not_self])

    def _admit(
        self, query_idx: np.ndarray, neighbour_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_idx = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.concatenate([query_idx, np.repeat(updated_idx, k)])
        neighbour_ids = np.concatenate(
            [neighbour_ids, self.neighbours[updated_idx].ravel()]
        )
        scores = np.concatenate([scores, self.scores[updated_idx].ravel()])
        order = np.lexsort((neighbour_ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.neighbours[updated_idx], self.scores[updated_idx] = (
            neighbour_ids[top_k],
            scores[top_k],
        )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, keeping squares finite and cosines unchanged."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponent)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _chord_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.clip(2 - 2 * cosine, 0, 4))
