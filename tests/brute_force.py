"""Answers found by comparing everything with everything, for small inputs."""

from __future__ import annotations

import numpy as np


def brute_force_knn(points: np.ndarray, point_ids, queries: np.ndarray, query_ids, k: int, exclude_self=False):
    """Reference answer on small inputs: list of (query_id, rank, id, d2)."""
    point_ids = np.asarray(point_ids, dtype=np.int64)
    out = []
    for qv, qid in zip(queries, query_ids):
        d = ((points.astype(np.int64) - np.asarray(qv, dtype=np.int64)) ** 2).sum(axis=1)
        order = np.lexsort((point_ids, d))
        rank = 0
        for j in order:
            if exclude_self and point_ids[j] == qid:
                continue
            rank += 1
            out.append((int(qid), rank, int(point_ids[j]), int(d[j])))
            if rank == k:
                break
    return out
