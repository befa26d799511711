"""Task-local and distributed union-find."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.frames import store
from shoplake.operators.components import find_connected_components
from shoplake.tasks import Batches, map_batches

EDGE_SCHEMA = "left long, right long"
MAX_UNION_FIND_NODES = 500_000


class UnionFind:
    """Disjoint sets of integers, each rooted at its smallest member."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self._parents)

    def find(self, node: int) -> int:
        """Return the root of the set containing ``node``, applying path compression."""
        root = node
        while root in self._parents:
            root = self._parents[root]
        while node != root:
            self._parents[node], node = root, self._parents[node]
        return root

    def unite(self, left: int, right: int) -> None:
        """Merge the sets of two nodes."""
        min_root, max_root = sorted((self.find(left), self.find(right)))
        if min_root != max_root:
            self._parents[max_root] = min_root

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root: a minimal edge list for the same sets."""
        return build_edge_batch((node, self.find(node)) for node in self._parents)


def build_edge_batch(edges: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    """Convert node pairs to a record batch matching ``EDGE_SCHEMA``."""
    left, right = np.array(list(edges), np.int64).reshape(-1, 2).T
    return pa.record_batch({"left": left, "right": right})


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to the ``root`` of its component; roots themselves are omitted.

    Each task merges its edges into a local union-find forest of bounded size. Trees that share a node
    are then merged and flattened by joins, in a logarithmic number of iterations.
    """

    def merge_local_edges(batches: Batches) -> Batches:
        forest = UnionFind()
        for batch in batches:
            for left, right in zip(
                batch["left"].to_numpy().tolist(), batch["right"].to_numpy().tolist()
            ):
                forest.unite(left, right)
            if len(forest) > MAX_UNION_FIND_NODES:
                yield forest.links()
                forest = UnionFind()
        yield forest.links()

    # A task's output depends on its input order, so materialize it to keep a shuffle from mixing task attempts.
    return find_connected_components(
        store(
            map_batches(
                edges.hint("rebalance", "right"), merge_local_edges, EDGE_SCHEMA
            )
        ),
        "left",
        "right",
    )
