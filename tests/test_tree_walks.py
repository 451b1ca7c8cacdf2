"""Test that one root-to-leaf traversal can be reused for any max_depth and min_samples_split."""

import numpy as np
import pytest

from straintrace.functions.sparse import SparseRows
from straintrace.models.trees import Trees


@pytest.mark.parametrize(
    ("max_depth", "min_samples_split"), [(0, 2), (3, 2), (7, 2), (20, 15)]
)
def test_terminal_node_lookup_by_leaf_matches_naive_traversal(
    max_depth, min_samples_split
):
    rng = np.random.default_rng(0)
    nodes = np.arange(20 * 255)
    left, right = (
        np.where(nodes % 255 < 127, nodes + nodes % 255 + offset, nodes)
        for offset in (1, 2)
    )
    feature = rng.integers(6, size=len(nodes))
    n_rows = rng.integers(2, 99, len(nodes))
    threshold, class_probs, points = map(
        rng.random, (len(nodes), (len(nodes), 3), (30, 6))
    )
    trees = Trees(
        nodes[::255], np.arange(6), feature, threshold, left, right, n_rows, class_probs
    )

    def find_terminal_node(node, point):
        for _ in range(max_depth):
            if n_rows[node] >= min_samples_split:
                node = (
                    left[node]
                    if point[feature[node]] <= threshold[node]
                    else right[node]
                )
        return node

    vectors = SparseRows.of_cells(
        *np.nonzero(points), points.ravel(), points.shape
    ).to_vectors()
    terminal_nodes = trees.ends(max_depth, min_samples_split)[trees.leaves(vectors)]
    assert terminal_nodes.tolist() == [
        [find_terminal_node(root, point) for point in points] for root in trees.roots
    ]
    assert np.array_equal(
        trees.votes(terminal_nodes), class_probs[terminal_nodes].sum(axis=0)
    )
