"""Prefix tree for the similarity join of two blocks of ordered sets within a task."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from creditloom.llm.arrays import sizes_to_offsets

# Maximum number of cells in the element-by-probe membership matrix.
MAX_CELLS = 2**25


class OrderedSet(NamedTuple):
    """A set's full size and, in ascending order, the elements it may share with other sets."""

    size: int
    elements: np.ndarray


@dataclass
class _Node:
    """Trie node with its incoming edge and its subtree's minimum set size and longest path."""

    edge: np.ndarray
    smallest: int
    longest: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    sets: list[int] = field(default_factory=list)


class SetTrie:
    """Path-compressed trie of ordered sets that stores each common prefix once."""

    def __init__(self, sets: list[OrderedSet]) -> None:
        self._sizes = [size for size, _ in sets]
        self._alphabet = np.unique(np.concatenate([elements for _, elements in sets]))
        self._root = _Node(np.empty(0, np.int64), sets[0].size, 0)
        for index, (size, elements) in enumerate(sets):
            self._insert(index, size, np.searchsorted(self._alphabet, elements))

    def matches(
        self, probes: list[OrderedSet], percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` with Jaccard similarity of at least ``percent``."""
        batch_size = max(1, MAX_CELLS // len(self._alphabet))
        for start in range(0, len(probes), batch_size):
            for index, matched in self._traverse(
                probes[start : start + batch_size], percent
            ):
                yield index, start + matched

    def _insert(self, index: int, size: int, path: np.ndarray) -> None:
        node, depth = self._root, 0
        while True:
            node.smallest, node.longest = min(node.smallest, size), max(
                node.longest, len(path)
            )
            if depth == len(path):
                node.sets.append(index)
                return
            suffix = path[depth:]
            child = node.children.setdefault(suffix[0], _Node(suffix, size, len(path)))
            min_len = min(len(suffix), len(child.edge))
            common_len = int(
                np.argmax(np.append(suffix[:min_len] != child.edge[:min_len], True))
            )
            if common_len < len(child.edge):
                split_node = _Node(
                    child.edge[:common_len], child.smallest, child.longest
                )
                child.edge = child.edge[common_len:]
                split_node.children[child.edge[0]] = child
                child = node.children[suffix[0]] = split_node
            node, depth = child, depth + common_len

    def _traverse(
        self, probes: list[OrderedSet], percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Match all probes in a single depth-first traversal of the trie.

        A probe's overlap with the current path applies to every set in the subtree. The probe is
        pruned from a subtree when it would miss the threshold even if the shorter of the two
        remaining suffixes matched in full.
        """
        alphabet_size = len(self._alphabet)
        sizes = np.array([size for size, _ in probes])
        elements = np.concatenate([elements for _, elements in probes])
        probe_ids = np.repeat(
            np.arange(len(probes)), [len(elements) for _, elements in probes]
        )
        codes = np.minimum(np.searchsorted(self._alphabet, elements), alphabet_size - 1)
        in_alphabet = self._alphabet[codes] == elements
        probe_ids = probe_ids[in_alphabet]
        codes = codes[in_alphabet]
        membership = np.zeros((alphabet_size, len(probes)), np.uint8)
        membership[codes, probe_ids] = 1
        keys = probe_ids * alphabet_size + codes
        ends = sizes_to_offsets(np.bincount(probe_ids, minlength=len(probes)))[1:]

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return 100 * overlap >= percent * (sizes[active] + size - overlap)

        stack = [
            (self._root, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))
        ]
        while stack:
            node, depth, active, overlap = stack.pop()
            if len(node.edge):
                remaining = ends[active] - np.searchsorted(
                    keys, active * alphabet_size + node.edge[0]
                )
                max_overlap = overlap + np.minimum(remaining, node.longest - depth)
                can_match = meets_threshold(max_overlap, active, node.smallest)
                if not can_match.any():
                    continue
                active = active[can_match]
                overlap = (
                    overlap[can_match]
                    + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
                )
            for index in node.sets:
                if len(
                    matched := active[
                        meets_threshold(overlap, active, self._sizes[index])
                    ]
                ):
                    yield index, matched
            depth += len(node.edge)
            stack.extend(
                (child, depth, active, overlap) for child in node.children.values()
            )
