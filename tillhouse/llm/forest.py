"""A forest of random-projection trees over one shard or sample of vectors."""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np

from tillhouse.llm.arrays import offsets_to_list_indices, concat_ranges


class RandomProjectionForest:
    """Balanced trees with one random direction per level and a median split at each node.

    Vectors are augmented with an extra coordinate that gives them equal norms. This reduces maximum
    inner product search to nearest-neighbour search, which the distance-based splits support.
    """

    def __init__(self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int):
        num_vectors, dimensions = vectors.shape
        self._unit = np.abs(vectors).max()
        self._radius = np.linalg.norm(vectors / self._unit, axis=1).max()
        augmented = self._lift(vectors)
        self._depth = depth = max(math.ceil(math.log2(num_vectors / leaf_size)), 0)

        directions = np.random.default_rng(seed).normal(
            size=(trees, depth, dimensions + 1)
        )
        if 0 < depth <= dimensions:
            directions = np.linalg.qr(directions.swapaxes(1, 2)).Q.swapaxes(1, 2)
        self._directions = directions
        self._bounds = np.arange(2**depth + 1) * num_vectors >> depth
        orders, self._cuts = zip(
            *(
                self._grow(tree_directions @ augmented.T)
                for tree_directions in directions
            )
        )
        self._count = num_vectors
        self._members = np.concatenate(orders)

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._unit / self._radius
        return np.column_stack(
            (scaled, np.sqrt((1 - np.square(scaled).sum(1)).clip(0)))
        )

    def _grow(self, projections: np.ndarray) -> tuple[np.ndarray, list[float]]:
        """Build a tree: vector indices in leaf order and split thresholds by node (the root is 1)."""
        order = np.arange(projections.shape[1])
        thresholds = [0.0]
        for level, values in enumerate(projections):
            stride = 2 ** (self._depth - level)
            order = order[
                np.lexsort(
                    (values[order], offsets_to_list_indices(self._bounds[::stride]))
                )
            ]
            midpoints = self._bounds[stride // 2 :: stride]
            thresholds += (
                (values[order[midpoints - 1]] + values[order[midpoints]]) / 2
            ).tolist()
        return order, thresholds

    def place(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        """Return the leaf index of each new vector in the given tree."""
        nodes = np.ones(len(vectors), np.int64)
        thresholds = np.array(self._cuts[tree])
        for values in self._directions[tree] @ self._lift(vectors).T:
            nodes = 2 * nodes + (values > thresholds[nodes])
        return nodes - 2**self._depth

    def leaves(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield every ``(tree, leaf)`` in best-first order, using one priority queue for all trees.

        A branch's cost is the sum of squared distances to the splits the query crosses to reach it.
        """
        scaled = np.append(query / np.abs(query).max(), 0.0)
        projections = (self._directions @ (scaled / np.linalg.norm(scaled))).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            thresholds = self._cuts[tree]
            for value in projections[tree][node.bit_length() - 1 :]:
                margin = value - thresholds[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree, node - 2**self._depth

    def candidates(self, query: np.ndarray, max_leaves: int) -> np.ndarray:
        """Return the sorted, distinct indices of the vectors in the first ``max_leaves`` leaves."""
        trees, leaves = np.array(list(islice(self.leaves(query), max_leaves))).T
        starts = self._bounds[leaves]
        positions = concat_ranges(
            trees * self._count + starts, self._bounds[leaves + 1] - starts
        )
        is_candidate = np.zeros(self._count, bool)
        is_candidate[self._members[positions]] = True
        return is_candidate.nonzero()[0]

    def budgets_to_reach(
        self, query: np.ndarray, target_indices: np.ndarray
    ) -> list[int]:
        """Return the number of leaves visited to find each target vector, in discovery order."""
        trees, positions = np.divmod(
            np.flatnonzero(np.isin(self._members, target_indices)), self._count
        )
        leaves = self._bounds.searchsorted(positions, "right") - 1
        targets_by_leaf = defaultdict(list)
        budget_by_target = {}
        for tree, leaf, position in zip(
            trees.tolist(), leaves.tolist(), positions.tolist()
        ):
            targets_by_leaf[tree, leaf].append(
                self._members[tree * self._count + position]
            )
        for num_visited, leaf in enumerate(self.leaves(query), 1):
            for target in targets_by_leaf.get(leaf, ()):
                budget_by_target.setdefault(target, num_visited)
            if len(budget_by_target) == len(target_indices):
                break
        return list(budget_by_target.values())
