"""Representation of a single decision tree in a boosted model."""

from typing import NamedTuple


class Node(NamedTuple):
    """A leaf, or a split that routes values <= `threshold` to `left_no` and all others to `right_no`."""

    node_value: float
    feature_no: int = -1
    threshold: float = 0.0
    left_no: int = -1
    right_no: int = -1

    @property
    def is_leaf(self) -> bool:
        return self.feature_no < 0


# Maps node number to node; node 0 is the root.
Tree = dict[int, Node]


def leaf_paths(tree: Tree, node_no: int = 0) -> dict[int, list[tuple[Node, int]]]:
    """Map each leaf number, from left to right, to its decision path as (split node, child number) pairs."""
    node = tree[node_no]
    if node.is_leaf:
        return {node_no: []}
    return {
        leaf_no: [(node, child_no), *subpath]
        for child_no in (node.left_no, node.right_no)
        for leaf_no, subpath in leaf_paths(tree, child_no).items()
    }
