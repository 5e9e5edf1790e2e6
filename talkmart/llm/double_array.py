"""A double-array trie (Aoe, 1989) with vectorized construction and traversal.

State ``s`` transitions on symbol ``c`` to state ``t = base[s] + c`` if ``check[t] == s``, so
advancing any number of traversals by one step takes two array lookups. State 0 is the root.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from talkmart.llm.arrays import sizes_to_offsets, owners, find_run_offsets

_FREE = -1


@dataclass(frozen=True)
class DoubleArray:
    """A trie's ``base`` and ``check`` arrays. The first and last slots never hold a child state."""

    base: np.ndarray
    check: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray, offsets: np.ndarray) -> tuple[Self, np.ndarray]:
        """Build a trie from one or more non-empty keys and return it with each key's final state.

        Each branching node reserves a range of slots for its children, and nodes without siblings
        fill the gaps. This avoids searching for slots and wastes little space on a small alphabet.
        """
        parents, labels, terminal_nodes = _build_trie_edges(symbols, offsets)
        run_offsets = find_run_offsets(parents)
        group = owners(run_offsets)
        first_child = run_offsets[:-1]
        last_child = run_offsets[1:] - 1
        child_offsets = labels - labels[first_child][group]
        is_branching = last_child > first_child

        range_offsets = (
            sizes_to_offsets(child_offsets[last_child][is_branching] + 1) + 1
        )
        start_slots = np.zeros(len(first_child), np.int64)
        start_slots[is_branching] = range_offsets[:-1]
        is_free = np.ones(range_offsets[-1] + np.count_nonzero(~is_branching), bool)
        is_free[0] = is_free[start_slots[group] + child_offsets] = False
        start_slots[~is_branching] = np.flatnonzero(is_free)[
            : np.count_nonzero(~is_branching)
        ]

        states = np.concatenate(([0], start_slots[group] + child_offsets))
        base = np.zeros(states.max() + 2, np.int32)
        check = np.full(len(base), _FREE, np.int32)
        base[states[parents[first_child]]] = start_slots - labels[first_child]
        check[states[1:]] = states[parents]
        return cls(base, check), states[terminal_nodes]

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the inputs that have a valid transition, and their next states."""
        targets = self.base.take(states) + symbols
        valid_indices = np.flatnonzero(self.check.take(targets, mode="clip") == states)
        return valid_indices, targets[valid_indices]


def _build_trie_edges(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the parents and labels of non-root nodes in BFS order, and each key's final node."""
    alphabet_size = int(symbols.max()) + 1
    lengths = np.diff(offsets)
    nodes = np.zeros(len(lengths), np.int64)
    levels = []
    node_count = 1
    for depth in range(lengths.max()):
        active_keys = np.flatnonzero(lengths > depth)
        edge_codes = (
            nodes[active_keys] * alphabet_size + symbols[offsets[active_keys] + depth]
        )
        edges, edge_indices = np.unique(edge_codes, return_inverse=True)
        nodes[active_keys] = node_count + edge_indices
        node_count += len(edges)
        levels.append(edges)
    return *np.divmod(np.concatenate(levels), alphabet_size), nodes
