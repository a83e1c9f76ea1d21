"""A z-fast trie over one slice of conversations (Belazzougui, Boldi and Vigna, "Dynamic z-fast tries", 2010).

The trie is compacted: it has a node only where conversations branch or end. Of the depths on the edge into a node, the
2-fattest is the one with the most trailing zeros in binary. The prefix of that length is the node's handle. Handles are
stored in a hash table, so finding where a conversation exits the trie takes a logarithmic number of lookups.
"""

from itertools import repeat

import numpy as np

from doorknock.llm.text_batches import lengths_to_offsets
from doorknock.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

ROOT = 0


def two_fattest(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the integer with the most trailing binary zeros in each interval ``(low, high]``."""
    n_zeros = np.frexp(low ^ high)[1] - 1
    return high >> n_zeros << n_zeros


class ZFastTrie:
    """A compacted trie of paths, where path i is ``step_hashes[offsets[i]:offsets[i + 1]]``.

    Each step is a hash of a turn and its depth. Each node has a ``depth``, a ``parent`` and a ``witness`` (any path
    through the node). ``end`` maps each path to its terminal node.
    """

    def __init__(self, step_hashes: np.ndarray, offsets: np.ndarray):
        self._sums = lengths_to_offsets(step_hashes)
        self._starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.depth, self.parent, self.witness = np.zeros((3, 1), np.int64)
        self.end = np.zeros(len(self.lengths), np.int64)
        self._by_handle, self._by_first_step = {}, {}
        # Random insertion order keeps the number of batches logarithmic in the number of paths.
        pending = np.random.default_rng(0).permutation(len(self.lengths))
        while len(pending):
            pending = self._insert_batch(pending)

    def signature(self, paths: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the hash of each path's prefix up to the given depth."""
        return (
            self._sums[self._starts[paths] + depths] - self._sums[self._starts[paths]]
        )

    def locate(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's exit node and depth. The path ends or leaves the trie on the edge into that node."""
        node = np.full(len(paths), ROOT)
        low = np.zeros(len(paths), np.int64)
        high = self.lengths[paths]
        while len(active := np.flatnonzero(low < high)):
            probe = two_fattest(low[active], high[active])
            found = self._look_up(self._by_handle, paths[active], probe)
            hit = found != ROOT
            node[active[hit]], low[active[hit]] = found[hit], self.depth[found[hit]]
            high[active[~hit]] = probe[~hit] - 1
        # A path may also enter one more edge and exit before reaching that edge's handle.
        longer = np.flatnonzero(low < self.lengths[paths])
        child = self._look_up(self._by_first_step, paths[longer], low[longer] + 1)
        node[longer[child != ROOT]] = child[child != ROOT]
        return node, self._agreement(paths, node)

    def gather(self, values: np.ndarray, reduce_op: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node's subtree using ``reduce_op``."""
        totals = values.copy()
        deepest_first = np.argsort(-self.depth)[:-1]
        for level in np.split(
            deepest_first, np.flatnonzero(np.diff(self.depth[deepest_first])) + 1
        ):
            reduce_op.at(totals, self.parent[level], totals[level])
        return totals

    def _insert_batch(self, paths: np.ndarray) -> np.ndarray:
        """Insert the paths, at most one per new edge, and return those deferred to the next batch."""
        node, depth = self.locate(paths)
        needs_split = depth < self.depth[node]
        node[needs_split] = self._split_edges(node[needs_split], depth[needs_split])
        self.end[paths] = node
        paths, node, depth = (
            values[depth < self.lengths[paths]] for values in (paths, node, depth)
        )
        first = np.unique(self.signature(paths, depth + 1), return_index=True)[1]
        self.end[paths[first]] = leaves = self._add(
            self.lengths[paths[first]], node[first], paths[first]
        )
        self._hash(leaves)
        return np.delete(paths, first)

    def _split_edges(self, nodes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Split the edge into each node at the given depth and return the new nodes."""
        split_points, inverse = np.unique(nodes << 32 | depths, return_inverse=True)
        children, depths = np.divmod(split_points, 1 << 32)
        new_nodes = self._add(depths, self.parent[children], self.witness[children])
        same_edge_as_prev = np.diff(children, prepend=-1) == 0
        is_deepest = np.diff(children, append=-1) != 0
        self.parent[new_nodes[same_edge_as_prev]] = new_nodes[same_edge_as_prev] - 1
        self.parent[children[is_deepest]] = new_nodes[is_deepest]
        self._hash(np.append(new_nodes, children[is_deepest]))
        return new_nodes[inverse]

    def _add(
        self, depths: np.ndarray, parents: np.ndarray, witnesses: np.ndarray
    ) -> np.ndarray:
        self.depth, self.parent = np.append(self.depth, depths), np.append(
            self.parent, parents
        )
        self.witness = np.append(self.witness, witnesses)
        return np.arange(len(self.depth) - len(depths), len(self.depth))

    def _hash(self, nodes: np.ndarray) -> None:
        """Index new or shortened edges. A split edge's keys are reassigned to its parts, so no key is ever deleted."""
        parent_depth = self.depth[self.parent[nodes]]
        for table, depths in (
            (self._by_handle, two_fattest(parent_depth, self.depth[nodes])),
            (self._by_first_step, parent_depth + 1),
        ):
            table.update(
                zip(
                    self.signature(self.witness[nodes], depths).tolist(), nodes.tolist()
                )
            )

    def _look_up(
        self, table: dict, paths: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        return np.fromiter(
            map(table.get, self.signature(paths, depths).tolist(), repeat(ROOT)),
            np.int64,
        )

    def _agreement(self, paths: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix of each path and its node, using binary search."""
        low = self.depth[self.parent[nodes]]
        high = np.minimum(self.depth[nodes], self.lengths[paths])
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_match = self.signature(paths, middle) == self.signature(
                self.witness[nodes], middle
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low
