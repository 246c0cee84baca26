"""Clusters of small vectors made up for these tests, against a plain loop."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from parley.llm import centroids


def _floor(x: float, limit: int = 1 << 27) -> int:
    return max(-limit, min(limit, math.floor(64 * x))) if abs(x) < 1e300 else int(math.copysign(limit, x))


def _clusters(rows: list[tuple], clusters: int, rounds: int) -> tuple[dict, list]:
    kept = [(i, [_floor(v) for v in x]) for i, x in rows if x is not None and len(x) == 64 and all(v is not None and math.isfinite(v) for v in x)]
    first = sorted(kept, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))[:clusters]
    points = [x for _, x in first]

    def assign() -> list[tuple]:
        out = []
        for i, x in kept:
            distance, number = min((sum((a - b) ** 2 for a, b in zip(x, p, strict=True)), n) for n, p in enumerate(points))
            out.append((i, number, distance))
        return out

    for _ in range(rounds):
        found = assign()
        for number in range(len(points)):
            own = [x for (_, x), (_, n, _) in zip(kept, found, strict=True) if n == number]
            if own:
                points[number] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return sorted(assign()), points


@pytest.mark.parametrize(("count", "clusters"), [(400, 16), (60, 23), (5, 16), (1, 1)])
def test_clusters_match_a_plain_loop(spark, count, clusters):
    rng = random.Random(count)
    # Few distinct values, so that many distances tie.
    rows = [(i, [rng.choice([-0.02, 0.0, 0.011, 0.5]) for _ in range(64)]) for i in range(count)]
    rows += [(count + i, rows[0][1]) for i in range(3)] + rows[:2]
    rows += [(900, None), (901, []), (902, [0.1] * 63), (903, [0.1] * 63 + [None]), (904, [float("nan")] * 64), (905, [float("inf")] * 64), (906, [-1e30] * 64)]
    frame = spark.createDataFrame([(*row, 1, 0) for row in rows], "vec_id long, embedding array<double>, cluster int, whole int").repartition(3)
    found, points = centroids.cluster_vectors(spark, frame, clusters=clusters)
    expected, expected_points = _clusters(rows, clusters, 3)
    assert sorted(map(tuple, found.collect())) == expected
    assert points.tolist() == expected_points


def test_tables_without_usable_vectors_give_no_rows(spark):
    frame = spark.createDataFrame([(1, [0.5]), (2, None)], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(spark, frame)[0].count() == 0
    assert centroids.cluster_vectors(spark, frame.where("false"))[0].count() == 0


def test_the_tree_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(7)
    points = rng.integers(-3, 3, (200, 5))
    vectors = rng.integers(-4, 4, (3000, 5))
    squared = ((vectors[:, None] - points[None]) ** 2).sum(axis=2)
    found, best = centroids.nearest(vectors, points, centroids.build_tree(points))
    assert (found == squared.argmin(axis=1)).all() and (best == squared.min(axis=1)).all()


def test_far_subtrees_are_left_out(monkeypatch):
    compared = 0
    plain = centroids._squared

    def counted(vectors, point):
        nonlocal compared
        compared += len(vectors)
        return plain(vectors, point)

    rng = np.random.default_rng(8)
    points = rng.integers(-1000, 1000, (256, 2))
    nodes = centroids.build_tree(points)
    monkeypatch.setattr(centroids, "_squared", counted)
    centroids.nearest(points[:100] + 1, points, nodes)
    assert compared < 100 * 256 / 4
