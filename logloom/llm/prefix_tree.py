"""Task-local set similarity join that searches a trie of sorted sets with batches of probe sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

# Maximum number of cells in the element-by-probe membership matrix.
_MAX_MEMBERSHIP_CELLS = 1 << 25


@dataclass(slots=True)
class Node:
    """A node of a path-compressed trie. For a leaf, ``member`` is the index of the set it represents."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    member: int | None
    children: list["Node"] = field(default_factory=list)


def find_similar_sets(
    sets: Sequence[np.ndarray],
    indexed_ids: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set_id, probe_ids, overlaps)`` for each indexed set with probes that meet the Jaccard threshold.

    Each set must be non-empty and sorted ascending; ``indexed_ids`` and ``probes`` are indices into
    ``sets``. Self-matches are excluded. Elements that occur in only one set cannot contribute to an
    overlap, so they are dropped from the paths, which lets near-duplicates share a prefix in the trie.
    """
    sizes = np.array([len(elements) for elements in sets])
    _, ranks, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    dense_ids = np.cumsum(is_shared) - 1
    paths = [
        dense_ids[set_ranks[is_shared[set_ranks]]]
        for set_ranks in np.split(ranks, np.cumsum(sizes)[:-1])
    ]
    root = build_trie(paths, sizes, indexed_ids)
    universe_size = int(is_shared.sum()) + 1
    batch_size = max(1, _MAX_MEMBERSHIP_CELLS // universe_size)
    for start in range(0, len(probes), batch_size):
        batch = probes[start : start + batch_size]
        matches = _search_trie(
            root,
            [paths[probe] for probe in batch],
            sizes[batch],
            universe_size,
            threshold,
        )
        for set_id, probe_idx, overlaps in matches:
            not_self = batch[probe_idx] != set_id
            if not_self.any():
                yield set_id, batch[probe_idx][not_self], overlaps[not_self]


def build_trie(
    paths: Sequence[np.ndarray], sizes: np.ndarray, set_ids: np.ndarray
) -> Node:
    """Build a trie of the selected paths by sorting them and splitting at the shortest adjacent common prefix."""
    order = np.array(
        sorted(set_ids, key=lambda set_id: paths[set_id].astype(">u4").tobytes())
    )
    lengths = np.array([len(paths[set_id]) for set_id in order])
    lcp_lengths = np.array(
        [
            _common_prefix_length(paths[left], paths[right])
            for left, right in pairwise(order)
        ]
    )
    roots: list[Node] = []
    stack = [(roots, 0, len(order), 0)]
    while stack:
        siblings, start, stop, parent_depth = stack.pop()
        is_leaf = stop - start == 1
        depth = lengths[start] if is_leaf else lcp_lengths[start : stop - 1].min()
        node = Node(
            edge=paths[order[start]][parent_depth:depth],
            longest_rest=lengths[start:stop].max() - depth,
            smallest_size=sizes[order[start:stop]].min(),
            member=order[start] if is_leaf else None,
        )
        siblings.append(node)
        if not is_leaf:
            split_points = (
                start + 1 + np.flatnonzero(lcp_lengths[start : stop - 1] == depth)
            )
            stack += [
                (node.children, *span, depth)
                for span in pairwise([start, *split_points, stop])
            ]
    return roots[0]


def _search_trie(
    root: Node,
    paths: list[np.ndarray],
    sizes: np.ndarray,
    universe_size: int,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the set id of each matching leaf, with the indices of the matching probes and their overlaps.

    The overlap along an edge is computed once for all sets below it. A probe is pruned from a subtree
    as soon as it would miss the threshold even if the shorter of the two remaining suffixes matched in full.
    """
    lengths = [len(path) for path in paths]
    elements = np.concatenate(paths)
    probe_idx = np.repeat(np.arange(len(paths)), lengths)
    membership = np.zeros((universe_size, len(paths)), bool)
    membership[elements, probe_idx] = True
    sorted_keys = probe_idx * universe_size + elements
    end_offsets = np.cumsum(lengths)
    # A Jaccard similarity of t requires an overlap of at least t / (1 + t) times the sum of the set sizes.
    overlap_num = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator

    stack = [
        (root, np.arange(len(paths)), np.zeros(len(paths), np.int64), np.array(lengths))
    ]
    while stack:
        node, active, overlaps, remaining = stack.pop()
        if len(node.edge):
            overlaps = (
                overlaps + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
            )
            remaining = end_offsets[active] - np.searchsorted(
                sorted_keys, active * universe_size + node.edge[-1], "right"
            )
        upper_bound = overlaps + np.minimum(remaining, node.longest_rest)
        is_candidate = (
            upper_bound * overlap_denom
            >= (sizes[active] + node.smallest_size) * overlap_num
        )
        if not is_candidate.any():
            continue
        state = active[is_candidate], overlaps[is_candidate], remaining[is_candidate]
        if node.member is not None:
            yield node.member, *state[:2]
        stack += [(child, *state) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length
