"""A flat neighbour graph over unit vectors, searched for everything within a cosine range.

The vectors are cut into small clusters that overlap, each cluster links its members to a pruned choice of
near neighbours, and the union of these lists is the graph. A search walks greedily from the
medoid of a cluster towards the query and then spreads over all links that stay in range.
"""

from __future__ import annotations

import numpy as np

CLUSTER = 256
# Each vector belongs to this many clusters.
OVERLAP = 2
CANDIDATES = 48
ALPHA = 1.2
STEPS = 24
QUERIES = 256
# Frontier nodes opened at a time, which bounds the memory of a step.
OPENED = 4096


def robust_prune(near: np.ndarray, vectors: np.ndarray, degree: int) -> np.ndarray:
    """Choose up to ``degree`` neighbours of every member of a cluster from its candidates, nearest first.

    A chosen neighbour removes the candidates that are nearer to it, by the factor ALPHA, than to the member
    itself, so links point in different directions. Returns member, neighbour pairs.
    """
    members = np.arange(len(near))
    distance = 1 - np.einsum("id,ikd->ik", vectors, vectors[near])
    open_ = near != members[:, None]
    pairs = []
    for _ in range(min(degree, near.shape[1])):
        best = np.where(open_, distance, np.inf).argmin(1)
        live = open_[members, best]
        if not live.any():
            break
        chosen = near[members, best]
        pairs.append(np.stack([members[live], chosen[live]], 1))
        between = 1 - np.einsum("id,ikd->ik", vectors[chosen], vectors[near])
        open_ &= ~((ALPHA * between <= distance) & live[:, None])
        open_[members, best] = False
    return np.concatenate(pairs) if pairs else np.empty((0, 2), int)


class RangeGraph:
    """Neighbour lists of unit vectors (float32), and the clusters whose medoids start a search."""

    def __init__(self, vectors: np.ndarray, degree: int):
        self.vectors, n = vectors, len(vectors)
        random = np.random.default_rng(n)
        centres = random.choice(n, -(-n // CLUSTER), replace=False)
        near = np.argsort(-(vectors @ vectors[centres].T), axis=1)[:, :OVERLAP]
        self.home = near[:, 0]
        self.medoids = centres.copy()
        pairs = [np.empty((0, 2), int)]
        for cluster in range(len(centres)):
            members = np.flatnonzero((near == cluster).any(1))
            if not len(members):
                continue
            own = vectors[members]
            self.medoids[cluster] = members[(own @ own.mean(0)).argmax()]
            for start in range(0, len(members), 4 * CLUSTER):  # a crowded cluster is linked part by part
                rows = own[start:start + 4 * CLUSTER]
                order = np.argsort(-(rows @ rows.T), axis=1, kind="stable")[:, :CANDIDATES]
                far = random.integers(0, len(rows), (len(rows), 8))  # a few distant ones keep the graph in one piece
                found = members[start:start + 4 * CLUSTER][robust_prune(np.concatenate([order, far], 1), rows, degree)]
                pairs.append(found)
                if start:  # parts of one cluster hold on to each other
                    last = members[start - 4 * CLUSTER:start]
                    nearest = (rows @ vectors[last].T).argmax(1)
                    pairs.append(np.stack([members[start:start + 4 * CLUSTER], last[nearest]], 1))
        both = np.concatenate(pairs)
        keys = np.unique(np.concatenate([both[:, 0] * n + both[:, 1], both[:, 1] * n + both[:, 0]]))
        self.links = keys % n
        self.starts = np.searchsorted(keys // n, np.arange(n + 1))

    def _open(self, query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, neighbour) for all neighbours of each (query, node)."""
        first, count = self.starts[node], self.starts[node + 1] - self.starts[node]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(query, count), self.links[np.repeat(first, count) + offset]

    def within(self, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``queries``, vector) for the vectors found in range of indexed ones, themselves included."""
        n, rows = len(self.vectors), np.arange(len(queries))
        likeness = np.full((len(queries), n), -2, np.float32)
        opened = np.zeros((len(queries), n), bool)

        def meet(query: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Measure the nodes a query sees for the first time."""
            new = np.unique((query * n + node)[likeness[query, node] < -1])
            query, node = new // n, new % n
            likeness[query, node] = np.einsum("id,id->i", self.vectors[queries[query]], self.vectors[node])
            return query, node

        meet(rows, self.medoids[self.home[queries]])
        for _ in range(STEPS):
            best = np.where(opened, -2, likeness).argmax(1)
            live = ~opened[rows, best] & (likeness[rows, best] > -1) & (likeness[rows, best] < cosine)
            if not live.any():
                break
            opened[rows[live], best[live]] = True
            meet(*self._open(rows[live], best[live]))
        meet(rows, queries)  # a query is in the graph itself, so its own links lead on as well
        query, node = np.nonzero((likeness >= cosine) & ~opened)
        while len(query):
            opened[query[:OPENED], node[:OPENED]] = True
            new_query, new_node = meet(*self._open(query[:OPENED], node[:OPENED]))
            close = likeness[new_query, new_node] >= cosine
            query, node = np.r_[query[OPENED:], new_query[close]], np.r_[node[OPENED:], new_node[close]]
        return np.nonzero(likeness >= cosine)


def join_groups(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of each pair (a, b); ``parent`` leads every vector to the first one of its group."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]
