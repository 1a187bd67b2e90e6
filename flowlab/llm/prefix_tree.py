"""Similar sets within one block, found by a walk over a prefix tree of the sets."""

from __future__ import annotations

import numpy as np


def linked_labels(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Merge the labels of sets whose Jaccard similarity is at least `percent` / 100.

    `sets` hold distinct uint64 elements; `labels` say which sets are known to
    belong together.  Returns the labels after merging, each the smallest of its
    group.  The result is exact.

    Elements that occur in the same sets of the block are merged into one weighted
    element; those of a single set only count towards its size.  Every set becomes
    a path through a tree whose elements stand in one order, frequent ones first.
    The walk computes the overlap of a tree edge with all other sets once for every
    path that shares it, and leaves a subtree when no set can still reach the
    overlap it needs with the elements that remain below.
    """
    labels = labels.copy()
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    paths, weights, holders = _weighted_paths(sets)
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths = [paths[i] for i in order]
    sizes = sizes[order]
    position = np.empty(len(order), dtype=np.int64)
    position[order] = np.arange(len(order))
    holders = [position[h] for h in holders]
    reach = [np.concatenate(([0], np.cumsum(weights[p]))) for p in paths]
    common = np.array([0, *map(_common_length, paths, paths[1:])], dtype=np.int64)
    found = labels[order]

    everyone = np.arange(len(order))
    todo = [(0, len(order), 0, everyone, np.zeros(len(order), dtype=np.int64))]
    while todo:
        start, end, depth, probes, overlap = todo.pop()
        leaf = end - start == 1
        until = len(paths[start]) if leaf else int(common[start + 1:end].min())
        if until > depth:
            parts = [holders[c] for c in paths[start][depth:until]]
            gained = np.bincount(np.concatenate(parts), np.repeat(weights[paths[start][depth:until]], list(map(len, parts))),
                                 minlength=len(order)).astype(np.int64)
            overlap = overlap + gained[probes]
        remaining = max(int(reach[i][-1] - reach[i][until]) for i in range(start, end))
        smallest = int(sizes[start:end].min())
        useful = (100 + percent) * (overlap + remaining) >= percent * (sizes[probes] + smallest)
        useful &= probes < (start if leaf else end)
        probes, overlap = probes[useful], overlap[useful]
        if not len(probes):
            continue
        if leaf:
            if sizes[start]:
                together = np.unique(np.append(found[probes], found[start]))
                if len(together) > 1:
                    found[np.isin(found, together)] = together[0]
            continue
        splits = [start, *(start + 1 + np.flatnonzero(common[start + 1:end] == until)), end]
        todo.extend((a, b, until, probes, overlap) for a, b in zip(splits, splits[1:]))
    labels[order] = found
    return labels


def _weighted_paths(sets: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
    """The sets as ascending element numbers, the weight of each number, and the sets that hold it."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([*sets, np.zeros(0, dtype=np.uint64)])
    by_element = np.argsort(elements, kind="stable")
    owner, elements = owner[by_element], elements[by_element]
    starts = np.flatnonzero(np.append(True, elements[1:] != elements[:-1])) if len(elements) else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.append(starts, len(elements)))
    if not (counts > 1).any():
        return [np.zeros(0, dtype=np.int64)] * len(sets), np.zeros(0, dtype=np.int64), []
    marks = np.random.default_rng(7).integers(1, 2**63, size=(len(sets), 2), dtype=np.uint64)
    held_by = np.add.reduceat(marks[owner], starts)
    shared = counts > 1
    starts, counts, held_by = starts[shared], counts[shared], held_by[shared]
    _, first, weights = np.unique(held_by, axis=0, return_index=True, return_counts=True)
    frequent_first = np.argsort(-counts[first], kind="stable")
    first, weights = first[frequent_first], weights[frequent_first]
    holders = [owner[starts[i]:starts[i] + counts[i]] for i in first]
    number = np.repeat(np.arange(len(first)), counts[first])
    holder = np.concatenate(holders)
    by_set = np.argsort(holder, kind="stable")
    ends = np.cumsum(np.bincount(holder, minlength=len(sets)))
    return np.split(number[by_set], ends[:-1]), weights, holders


def _common_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    different = np.flatnonzero(a[:n] != b[:n])
    return int(different[0]) if len(different) else n
