"""Scaling, k-means, silhouettes and the Ward tree against small NumPy oracles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cantonal.operators import clustering
from cantonal.operators.clustering import cut_labels, kmeans, silhouettes, standardize, ward_tree

POINTS = [0.0, 1.0, 5.0, 7.0]


def test_standardize_golden(spark):
    df = spark.createDataFrame([(i, [x]) for i, x in enumerate(POINTS)], "id int, rates array<double>")
    z = [r.z[0] for r in standardize(df, "rates").orderBy("id").collect()]
    assert np.allclose(z, (np.array(POINTS) - 3.25) / 2.861381, atol=1e-6)


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(i, [x, 4.0]) for i, x in enumerate(POINTS)], "id int, rates array<double>")
    assert {r.z[1] for r in standardize(df, "rates").collect()} == {0.0}


def test_kmeans_inertia_golden(spark):
    df = spark.createDataFrame([(f"p{i}", x) for i, x in enumerate(POINTS)], "key string, x double")
    inertias = [round(kmeans(df, ["key"], ["x"], k)[1], 6) for k in (1, 2, 3)]
    assert inertias == [32.75, 2.5, 0.5]
    labels = {r.key: r.cluster for r in kmeans(df, ["key"], ["x"], 2)[0].collect()}
    assert labels == {"p0": 0, "p1": 0, "p2": 1, "p3": 1}


def test_silhouette_golden(spark):
    df = spark.createDataFrame(
        [(i, x, [0, lab]) for i, (x, lab) in enumerate(zip(POINTS, [0, 0, 1, 1]))],
        "id int, x double, labels array<int>",
    )
    got = {r.labeling: r.silhouette for r in silhouettes(df, "id", ["x"], "labels").collect()}
    assert got[0] == 0.0 and round(got[1], 6) == 0.720299


def _greedy_ward(x):
    clusters = {i: (1, x[i]) for i in range(len(x))}
    out, nxt = [], len(x)
    while len(clusters) > 1:
        ids = sorted(clusters)
        best = None
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                (na, ca), (nb, cb) = clusters[a], clusters[b]
                h = np.sqrt(2 * na * nb / (na + nb)) * np.linalg.norm(ca - cb)
                if best is None or h < best[0] - 1e-12:
                    best = (h, a, b)
        h, a, b = best
        (na, ca), (nb, cb) = clusters.pop(a), clusters.pop(b)
        clusters[nxt] = (na + nb, (na * ca + nb * cb) / (na + nb))
        out.append((a, b, h, na + nb))
        nxt += 1
    return out


def test_ward_golden_and_cut(spark):
    leaves = spark.createDataFrame([(i, 1, [x]) for i, x in enumerate(POINTS)], "leaf long, size long, centroid array<double>")
    tree, paths, n = ward_tree(spark, leaves)
    rows = tree.orderBy("step").collect()
    assert [(r.left, r.right, r.size) for r in rows] == [(0, 1, 2), (2, 3, 2), (4, 5, 4)]
    assert np.allclose([r.height for r in rows], [1.0, 2.0, 7.778175], atol=1e-6)
    labels = {r.leaf: r.labels for r in cut_labels(paths, n, [1, 2, 3]).collect()}
    assert labels == {0: [0, 0, 0], 1: [0, 0, 0], 2: [0, 1, 1], 3: [0, 1, 2]}


def test_ward_matches_greedy_on_random_points(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(40, 2))
    leaves = spark.createDataFrame(
        [(i, 1, [float(a), float(b)]) for i, (a, b) in enumerate(x)], "leaf long, size long, centroid array<double>"
    )
    tree, _, _ = ward_tree(spark, leaves)
    rows = tree.orderBy("step").collect()
    want = _greedy_ward(x)
    assert [(r.left, r.right, r.size) for r in rows] == [(min(a, b), max(a, b), s) for a, b, _, s in want]
    assert np.allclose([r.height for r in rows], [h for _, _, h, _ in want])
    assert all(rows[i].height <= rows[i + 1].height + 1e-12 for i in range(len(rows) - 1))
    assert tree.where(F.col("left") >= F.col("right")).count() == 0


def test_kmeans_is_a_fixed_point(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(c, 0.7, size=(40, 2)) for c in ((0, 0), (4, 1), (1, 5))])
    df = spark.createDataFrame(
        [(f"e{i:03d}", float(x), float(y)) for i, (x, y) in enumerate(pts)], "key string, x double, y double"
    )
    labelled, cost = kmeans(df, ["key"], ["x", "y"], 3)
    rows = labelled.join(df, "key").collect()
    labels = np.array([r.cluster for r in rows])
    xy = np.array([[r.x, r.y] for r in rows])
    means = np.array([xy[labels == c].mean(axis=0) for c in range(3)])
    nearest = np.argmin(((xy[:, None, :] - means[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).all() and sorted(set(labels)) == [0, 1, 2]
    assert abs(cost - ((xy - means[labels]) ** 2).sum()) < 1e-6
    firsts = [min(r.key for r in rows if r.cluster == c) for c in range(3)]
    assert firsts == sorted(firsts)


def test_scores_properties_on_cantons(spark, sf001):
    from cantonal.plans.segmentation import pca_variance_job, scores_from_root

    scores = scores_from_root(spark, sf001)
    rows = scores.cantons.select("z", "pc1", "pc2").collect()
    z = np.array([r.z for r in rows])
    assert np.allclose(z.mean(axis=0), 0.0, atol=1e-9)
    sd = z.std(axis=0)
    assert np.all(np.isclose(sd, 1.0) | np.isclose(sd, 0.0))
    pcs = np.array([[r.pc1, r.pc2] for r in rows])
    assert np.allclose(pcs.mean(axis=0), 0.0, atol=1e-9)
    assert abs(np.corrcoef(pcs.T)[0, 1]) < 1e-6
    values, vectors = np.linalg.eigh(np.cov(z.T))
    order = np.argsort(values)[::-1]
    for j in range(2):
        axis = vectors[:, order[j]]
        axis = axis if axis[np.argmax(np.abs(axis))] > 0 else -axis
        assert np.allclose(pcs[:, j], z @ axis, atol=1e-6)
    ratios = [r.ratio for r in pca_variance_job(spark, sf001).orderBy("component").collect()]
    want = values[order] / values.sum()
    assert np.allclose(ratios[:7], want[:7], atol=1e-9)


def test_ward_cuts_match_greedy_partitions(spark):
    rng = np.random.default_rng(23)
    x = rng.normal(size=(36, 2))
    leaves = spark.createDataFrame(
        [(i, 1, [float(a), float(b)]) for i, (a, b) in enumerate(x)], "leaf long, size long, centroid array<double>"
    )
    _, paths, n = ward_tree(spark, leaves)
    ks = [2, 3, 4, 5]
    got = {r.leaf: r.labels for r in cut_labels(paths, n, ks).collect()}
    merges = _greedy_ward(x)
    for j, k in enumerate(ks):
        members = {i: {i} for i in range(n)}
        for step, (a, b, _, _) in enumerate(merges[: n - k]):
            members[n + step] = members.pop(a) | members.pop(b)
        want = sorted(sorted(m) for m in members.values())
        groups: dict = {}
        for leaf, labels in got.items():
            groups.setdefault(labels[j], set()).add(leaf)
        assert sorted(sorted(g) for g in groups.values()) == want


def test_ward_takes_equal_heights_by_the_smaller_pair(spark):
    leaves = spark.createDataFrame(
        [(i, 1, [x]) for i, x in enumerate([0.0, 0.0, 0.0, 5.0, 5.0])], "leaf long, size long, centroid array<double>"
    )
    tree, _, _ = ward_tree(spark, leaves)
    assert [(r.left, r.right) for r in tree.orderBy("step").collect()] == [(0, 1), (2, 5), (3, 4), (6, 7)]


def test_ward_merges_copies_in_greedy_order(spark):
    """Many leaves at a few points, in mixed order: every tie goes to the smaller pair."""
    spots = [0.0, 9.0, 0.0, 4.0, 0.0, 9.0, 0.0, 0.0, 4.0, 0.0, 30.0, 9.0, 0.0, 9.0, 0.0, 9.0]
    leaves = spark.createDataFrame([(i, 1, [x]) for i, x in enumerate(spots)], "leaf long, size long, centroid array<double>")
    tree, _, _ = ward_tree(spark, leaves)
    rows = tree.orderBy("step").collect()
    want = _greedy_ward(np.array(spots)[:, None])
    assert [(r.left, r.right, r.size) for r in rows] == [(min(a, b), max(a, b), s) for a, b, _, s in want]
    assert np.allclose([r.height for r in rows], [h for _, _, h, _ in want])


def test_ward_takes_equal_gaps_by_the_smaller_pair(spark):
    """Pairs at equal distances above 0, some sharing a point."""
    spots = [20.0, 0.0, 1.0, 2.0, 21.0, 40.0, 3.0, 41.0, 42.0]
    leaves = spark.createDataFrame([(i, 1, [x]) for i, x in enumerate(spots)], "leaf long, size long, centroid array<double>")
    tree, _, _ = ward_tree(spark, leaves)
    want = _greedy_ward(np.array(spots)[:, None])
    got = [(r.left, r.right, r.size) for r in tree.orderBy("step").collect()]
    assert got == [(min(a, b), max(a, b), s) for a, b, _, s in want]


def test_ward_of_one_leaf_has_no_merge(spark):
    leaves = spark.createDataFrame([(0, 1, [2.0])], "leaf long, size long, centroid array<double>")
    tree, paths, n = ward_tree(spark, leaves)
    assert tree.count() == 0 and cut_labels(paths, n, [1]).first().labels == [0]


def test_ward_and_silhouettes_in_several_blocks(spark, monkeypatch):
    """Rounds over several blocks give the greedy tree too."""
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 2))
    leaves = spark.createDataFrame(
        [(i, 1, [float(a), float(b)]) for i, (a, b) in enumerate(x)], "leaf long, size long, centroid array<double>"
    )
    tree, paths, n = ward_tree(spark, leaves)
    want = _greedy_ward(x)
    rows = tree.orderBy("step").collect()
    assert [(r.left, r.right, r.size) for r in rows] == [(min(a, b), max(a, b), s) for a, b, _, s in want]
    held = {i: {i} for i in range(n)}
    for step, (a, b, _, _) in enumerate(want):
        held[n + step] = held[a] | held[b]
    assert {r.leaf: r.path for r in paths.collect()} == {
        i: [c for c in range(n, 2 * n - 1) if i in held[c]] for i in range(n)
    }
    points = leaves.join(cut_labels(paths, n, [3]), on="leaf").select(
        "leaf", F.col("centroid")[0].alias("x"), F.col("centroid")[1].alias("y"), "labels"
    )
    labels = np.array([r.labels[0] for r in points.orderBy("leaf").collect()])
    gap = np.linalg.norm(x[:, None] - x[None, :], axis=2)
    scores = []
    for i in range(n):
        own = (labels == labels[i]).sum()
        a = gap[i][labels == labels[i]].sum() / max(own - 1, 1)
        b = min(gap[i][labels == c].mean() for c in set(labels) - {labels[i]})
        scores.append((b - a) / max(a, b) if own > 1 else 0.0)
    assert abs(silhouettes(points, "leaf", ["x", "y"], "labels").first().silhouette - np.mean(scores)) < 1e-9
