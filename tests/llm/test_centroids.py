"""Clustering against a full search in every round."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from tillroll.llm import centroids

TABLE = "vec_id long, embedding array<double>, cluster string"


def full_search(vectors: list[tuple[int | None, list[float]]], k: int, rounds: int) -> list[tuple]:
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in vectors]
    ordered = sorted(points, key=lambda p: (hashlib.sha256(f"1:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centres = [p[1] for p in ordered[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for _, v in points:
            members.setdefault(nearest(v)[1], []).append(v)
        for j, found in members.items():
            centres[j] = [sum(x) // len(found) for x in zip(*found, strict=True)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in points]


@pytest.mark.parametrize(("k", "rounds"), [(5, 4), (1, 2), (500, 1)])
def test_clusters_match_a_full_search(spark, k, rounds):
    draw = random.Random(5)
    good = [(i, [draw.gauss(3 * (i % 4), 1), draw.gauss(0, 1), -0.01]) for i in range(200)]
    good += good[:3] + [(None, [0.5, 0.5, 0.5]), (300, [9.0, 9.0, 9.0]), (301, [9.0, 9.0, 9.0]), (302, [-1e6, 1e6, 0.0])]
    odd = [(400, None), (401, [1.0, None, 1.0]), (402, [float("nan"), 0.0, 0.0]), (403, [float("inf"), 0.0, 0.0]), (404, [1.0]), (405, [])]
    table = spark.createDataFrame([(i, v, "other") for i, v in good + odd], TABLE)
    found, _ = centroids.cluster(table, k=k, rounds=rounds, size=3)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(full_search(good, k, rounds), key=str)


def test_no_point_of_the_sphere_gains_more_than_the_bound():
    draw = np.random.default_rng(0)
    tighter = 0
    for _ in range(300):
        centre, old, new = draw.normal(size=(3, 4)) * [[3], [3], [1]]
        new = new + old
        radius = draw.uniform(0, 3)
        directions = draw.normal(size=(500, 4))
        points = centre + radius * directions / np.linalg.norm(directions, axis=1)[:, None]
        gains = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = centroids.closest_gain(centre, radius, old, new)
        assert gains.max() <= bound + 1e-9
        tighter += bound < 0.9 * np.linalg.norm(new - old)
    assert tighter > 100


def test_most_vectors_are_settled_without_a_scan(monkeypatch):
    draw = np.random.default_rng(1)
    centres = np.array([[0, 0], [1000, 0], [0, 1000]])
    v = np.concatenate([draw.integers(-50, 50, (100, 2)) + c for c in centres])
    nobody = np.zeros(len(centres))
    cluster, _, others = centroids.assign(v, np.zeros(300, np.int64), np.zeros(300), centres, nobody)
    scanned = []
    squared = centroids._squared
    monkeypatch.setattr(centroids, "_squared", lambda a, b: scanned.append(len(a)) or squared(a, b))
    again, _, _ = centroids.assign(v, cluster, others, centres + 3, centroids.loosening(centres, centres + 3, np.full(3, 75.0)))
    assert scanned == [300] and again.tolist() == [0] * 100 + [1] * 100 + [2] * 100


def test_empty_table(spark):
    found, centres = centroids.cluster(spark.createDataFrame([], TABLE), size=3)
    assert found.isEmpty() and len(centres) == 0
