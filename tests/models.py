"""Plain-Python versions of the iterative algorithms, giving the expected test results.

They work on lists of ``(src, dst)`` or ``(src, dst, weight)`` tuples and a
set of vertex ids, and follow the definitions literally.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict


def pagerank_fixed(vertices, edges, num_iter, reset, start=None, normalize=False):
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    rank = {v: (reset if start is None else start) for v in vertices}
    for _ in range(num_iter):
        acc = defaultdict(float)
        for s, d in edges:
            acc[d] += rank[s] / out[s]
        rank = {v: reset + (1 - reset) * acc.get(v, 0.0) for v in vertices}
    if normalize:
        total = sum(rank.values())
        rank = {v: r * len(vertices) / total for v, r in rank.items()}
    return rank


def pagerank_delta(vertices, edges, tol, reset, max_iter=1000):
    out = defaultdict(int)
    adj = defaultdict(list)
    for s, d in edges:
        out[s] += 1
        adj[s].append(d)
    rank = {v: reset for v in vertices}
    delta = {v: reset for v in vertices}
    rounds = 0
    while any(x > tol for x in delta.values()):
        rounds += 1
        assert rounds <= max_iter
        acc = defaultdict(float)
        for u, x in delta.items():
            if x > tol:
                for d in adj[u]:
                    acc[d] += x / out[u]
        delta = {v: 0.0 for v in vertices}
        for v, x in acc.items():
            delta[v] = (1 - reset) * x
            rank[v] += delta[v]
    return rank, rounds


def hits(vertices, edges, num_iter):
    hub = {v: 1.0 for v in vertices}
    auth = {v: 0.0 for v in vertices}
    for _ in range(num_iter):
        auth = {v: 0.0 for v in vertices}
        for s, d in edges:
            auth[d] += hub[s]
        n = math.sqrt(sum(x * x for x in auth.values()))
        auth = {v: (x / n if n else 0.0) for v, x in auth.items()}
        hub = {v: 0.0 for v in vertices}
        for s, d in edges:
            hub[s] += auth[d]
        n = math.sqrt(sum(x * x for x in hub.values()))
        hub = {v: (x / n if n else 0.0) for v, x in hub.items()}
    return hub, auth


def dijkstra(vertices, edges, source):
    adj = defaultdict(list)
    for s, d, w in edges:
        adj[s].append((d, w))
    dist = {v: math.inf for v in vertices}
    if source not in dist:
        return dist
    dist[source] = 0.0
    heap = [(0.0, source)]
    while heap:
        d0, u = heapq.heappop(heap)
        if d0 > dist[u]:
            continue
        for v, w in adj[u]:
            if d0 + w < dist[v]:
                dist[v] = d0 + w
                heapq.heappush(heap, (d0 + w, v))
    return dist


def longest_path_rounds(vertices, edges, max_iter=10000):
    depth = {v: 0 for v in vertices}
    changes = []
    for r in range(1, max_iter + 1):
        new = {v: 0 for v in vertices}
        for s, d in edges:
            new[d] = max(new[d], depth[s] + 1)
        change = sum(new[v] - depth[v] for v in vertices)
        depth = new
        changes.append((r, change))
        if change == 0:
            return depth, changes
    raise RuntimeError("no fixed point")


def min_label(vertices, edges, k):
    label = {v: v for v in vertices}
    for _ in range(k):
        new = dict(label)
        for s, d in edges:
            new[d] = min(new[d], label[s])
        label = new
    return label
