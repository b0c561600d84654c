"""Clusters of vectors against plain loops over whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

from feedback_analytics.llm.vector_clusters import cluster_report, cluster_vectors


def plain_clusters(vectors, k, components, rounds, scale=64):
    kept = [(i, [math.floor(x * scale) for x in v]) for i, v in vectors if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(xs) // len(xs) for xs in zip(*m, strict=True)] if m else c for c, m in zip(centroids, members, strict=True)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = [sum(d for _, c, d in found if c == n) for n in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in found)


def table(spark, rows, parts=3):
    return spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id long, embedding array<float>, cluster int, tile string").repartition(parts)


def odd_vectors(components):
    random.seed(5)
    centres = [[random.gauss(0, 1) for _ in range(components)] for _ in range(6)]
    # Halves and quarters are exact as floats, and give equal distances now and then.
    rows = [(i, [round(4 * random.gauss(x, 0.4)) / 4 for x in centres[i % 6]]) for i in range(300)]
    rows += [(1000, rows[0][1]), (1000, rows[0][1]), (1001, rows[0][1]), (1002, [50000.0] * components)]
    bad = [None, [], [1.0], [None] * components, [float("nan")] * components, [float("-inf")] + [0.0] * (components - 1)]
    return rows + [(2000 + i, v) for i, v in enumerate(bad)]


def test_equals_plain_loops(spark):
    for components in (64, 40):
        rows = odd_vectors(components)
        got = cluster_report(table(spark, rows), components=components)
        assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
        assert sorted(map(tuple, got.collect())) == plain_clusters(rows, 16, components, 3)


def test_few_and_no_vectors(spark):
    rows = odd_vectors(64)[:3]
    assert sorted(map(tuple, cluster_report(table(spark, rows)).collect())) == plain_clusters(rows, 16, 64, 3)
    assert cluster_report(table(spark, [])).count() == 0
    found, centroids = cluster_vectors(table(spark, [(1, None)]))
    assert found.count() == centroids.count() == 0
