"""A double-array trie over byte strings, built and walked with arrays."""

from __future__ import annotations

import numpy as np

# Nodes with more children than the first number get 256 places of their own.  The others fill gaps, those
# with more children than each of the next numbers before the rest.
CHILDREN = (40, 12, 5, 2, 1, 0)


class DoubleArrayTrie:
    """``keys`` in two arrays: the child of node s by byte b is ``base[s] + b``, if ``check`` there names s.

    ``key_at`` has the position of the key that ends in a node, or -1.  Keys must be distinct.
    """

    def __init__(self, keys: list[bytes]):
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int32)
        sizes = np.array([len(keys[i]) for i in order], np.int32)
        flat = np.frombuffer(b"".join(keys[i] for i in order), np.uint8)
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        # Nodes are numbered level by level, so parents never descend; node 0 is the root.
        parents, labels, ends = [np.zeros(0, np.int32)], [np.zeros(0, np.uint8)], np.zeros(len(keys), np.int32)
        active, above, nodes = np.arange(len(keys), dtype=np.int32), np.zeros(len(keys), np.int32), 1
        for depth in range(int(sizes.max(initial=0))):
            longer = sizes[active] > depth
            active, above = active[longer], above[longer]
            label = flat[starts[active] + depth]
            new = np.ones(len(active), bool)
            new[1:] = (above[1:] != above[:-1]) | (label[1:] != label[:-1])
            parents.append(above[new])
            labels.append(label[new])
            above = np.cumsum(new, dtype=np.int32) + np.int32(nodes - 1)
            nodes += int(new.sum())
            last = sizes[active] == depth + 1
            ends[active[last]] = above[last]
        parent, label = np.concatenate(parents), np.concatenate(labels)
        base, size = self._place(parent, label, nodes)
        slot = np.zeros(nodes, np.int32)
        slot[1:] = base[parent] + label
        self.base = np.zeros(size, np.int32)
        self.base[slot] = base
        self.check = np.full(size, -1, np.int32)
        self.check[slot[1:]] = slot[parent]
        self.key_at = np.full(size, -1, np.int32)
        self.key_at[slot[ends]] = order

    @staticmethod
    def _place(parent: np.ndarray, label: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
        """A base for each node such that no two children share a place, and the length of the arrays."""
        counts = np.bincount(parent, minlength=nodes).astype(np.int32)
        base = np.zeros(nodes, np.int32)
        wide = np.flatnonzero(counts > CHILDREN[0])
        base[wide] = 1 + 256 * np.arange(len(wide))
        size = 257 + 256 * len(wide) + 3 * len(parent) // 2
        used, owner = np.zeros(size + 256, bool), np.zeros(size + 256, np.int32)
        used[0] = True
        siblings = counts[parent]
        placed = siblings > CHILDREN[0]
        used[base[parent[placed]] + label[placed]] = True
        rng = np.random.default_rng(1)
        for most, least in zip(CHILDREN, CHILDREN[1:]):
            part = (siblings > least) & (siblings <= most)
            parents, labels = parent[part], label[part]
            while len(parents):
                # All these nodes try a random base at once; those whose places are free and not claimed stay.
                first = np.append(True, parents[1:] != parents[:-1])
                waiting, nth = parents[first], np.cumsum(first, dtype=np.int32) - np.int32(1)
                tried = rng.integers(1, size, len(waiting), dtype=np.int32)
                slots = tried[nth] + labels
                owner[slots] = nth
                failed = np.zeros(len(waiting), bool)
                failed[nth[used[slots] | (owner[slots] != nth)]] = True
                base[waiting[~failed]] = tried[~failed]
                stays = ~failed[nth]
                used[slots[stays]] = True
                parents, labels = parents[~stays], labels[~stays]
        return base, size + 256

    def step(self, states: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next state of each position, and whether there is one."""
        following = self.base[states] + labels
        return following, self.check[following] == states
