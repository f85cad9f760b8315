"""Canton segments and the reports on them against NumPy and plain Python."""

from __future__ import annotations

import collections
import os

import numpy as np
import pytest

from cantonal.plans import segmentation as s
from cantonal.schema import MEASURES


@pytest.fixture(scope="module")
def scores(spark, odd):
    return s.scores_from_root(spark, odd)


@pytest.fixture(scope="module")
def segments(spark, scores):
    return s._keep(spark, s.segment(spark, scores), "segments")


@pytest.fixture(scope="module")
def shapes(spark, odd):
    return spark.read.parquet(os.path.join(odd, "canton_shapes.parquet"))


def place(row):
    return row.province, row.canton


def points(rows):
    return np.array([[r.pc1, r.pc2] for r in rows])


def ward_partitions(x):
    """Cluster numbers of each point for every k, from a greedy merge of the nearest clusters."""
    clusters = {i: [i] for i in range(len(x))}
    found = {}
    while True:
        labels = np.empty(len(x), dtype=int)
        for number, members in enumerate(sorted(clusters.values(), key=min)):
            labels[members] = number
        found[len(clusters)] = labels
        if len(clusters) == 1:
            return found
        ids = sorted(clusters)
        means = np.array([x[clusters[i]].mean(axis=0) for i in ids])
        sizes = np.array([len(clusters[i]) for i in ids], dtype=float)
        gaps = np.linalg.norm(means[:, None] - means[None], axis=2)
        heights = np.sqrt(2 * sizes[:, None] * sizes / (sizes[:, None] + sizes)) * gaps
        heights[np.tril_indices(len(ids))] = np.inf
        a, b = np.unravel_index(heights.argmin(), heights.shape)
        clusters[len(x) * 2 - len(ids)] = clusters.pop(ids[a]) + clusters.pop(ids[b])


def silhouette(x, labels):
    gaps = np.linalg.norm(x[:, None] - x[None], axis=2)
    values = []
    for i, own in enumerate(labels):
        others = [gaps[i][labels == c].mean() for c in set(labels) - {own}]
        members = (labels == own).sum()
        a = gaps[i][labels == own].sum() / max(members - 1, 1)
        values.append((min(others) - a) / max(a, min(others)) if others and members > 1 else 0.0)
    return np.mean(values)


def test_segments_hold_both_partitions(scores, segments):
    rows = sorted(segments.collect(), key=place)
    assert [place(r) for r in rows] == sorted(place(r) for r in scores.cantons.collect())
    x = points(rows)
    assert [r.ward_cluster for r in rows] == ward_partitions(x)[3].tolist()
    labels = np.array([r.kmeans_cluster for r in rows])
    means = np.array([x[labels == c].mean(axis=0) for c in range(3)])
    assert (np.linalg.norm(x[:, None] - means[None], axis=2).argmin(axis=1) == labels).all()
    for r in rows:
        assert np.isclose(r.rates[MEASURES.index("total_sales")], float(r.total_sales or 0) * 10000 / r.population)


def test_sweeps_score_each_number_of_clusters(spark, scores):
    rows = sorted(scores.cantons.collect(), key=place)
    x = points(rows)
    cuts = ward_partitions(x)
    for r in s.ward_sweep(spark, scores).collect():
        assert np.isclose(r.silhouette, 0.0 if r.k == 1 else silhouette(x, cuts[r.k]))
    sweep = {r.k: r for r in s.kmeans_sweep(spark, scores, ks=range(1, 4)).collect()}
    assert np.isclose(sweep[1].inertia, ((x - x.mean(axis=0)) ** 2).sum()) and sweep[1].silhouette == 0.0
    for k in (2, 3):
        labelled = {place(r): r.cluster for r in s.kmeans(scores.cantons, s.PLACE, ["pc1", "pc2"], k)[0].collect()}
        labels = np.array([labelled[place(r)] for r in rows])
        inertia = sum(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum() for c in range(k))
        assert np.isclose(sweep[k].inertia, inertia) and np.isclose(sweep[k].silhouette, silhouette(x, labels))


def test_sampled_silhouette_and_small_clusters_are_exact_when_they_cover_all(spark, scores):
    rows = sorted(scores.cantons.collect(), key=place)
    want = ward_partitions(points(rows))[3]
    sampled = s.silhouette_sampled(spark, scores, s=len(rows)).first()
    assert sampled.sampled == len(rows) and np.isclose(sampled.silhouette, silhouette(points(rows), want))
    found = {place(r): r.cluster for r in s.ward_large_approx(spark, scores, micro_clusters=len(rows)).collect()}
    assert [found[place(r)] for r in rows] == want.tolist()


def test_reports_on_segments(segments, shapes):
    rows = sorted(segments.collect(), key=place)
    labels = {"kmeans": np.array([r.kmeans_cluster for r in rows]), "ward": np.array([r.ward_cluster for r in rows])}
    sizes = {(r.algorithm, r.cluster): r.cantons for r in s.cluster_sizes(segments).collect()}
    assert sizes == {(a, c): (found == c).sum() for a, found in labels.items() for c in set(found.tolist())}
    rates = np.array([r.rates for r in rows])
    profiles = s.cluster_profiles(segments).collect()
    assert len(profiles) == len(sizes)
    for r in profiles:
        assert np.allclose(r.mean_rates, rates[labels[r.algorithm] == r.cluster].mean(axis=0))
    for r in s.model_comparison(segments).collect():
        assert abs(r.silhouette - silhouette(points(rows), labels[r.algorithm])) <= 0.005 + 1e-9

    boundaries = collections.Counter(place(r) for r in shapes.collect())
    mapped = collections.Counter(
        (*place(r), r.kmeans_cluster, r.ward_cluster) for r in s.clustered_canton_map(segments, shapes).collect()
    )
    want = {(*place(r), r.kmeans_cluster, r.ward_cluster): boundaries[place(r)] for r in rows if place(r) in boundaries}
    assert mapped == want
    ranked = sorted((r for r in rows if place(r) in boundaries), key=lambda r: (-r.population, place(r)))[:10]
    top = s.top_populous_cantons(segments, shapes).orderBy("rank").collect()
    assert [(r.rank, *place(r), r.kmeans_cluster, r.total_sales) for r in top] == [
        (i + 1, *place(r), r.kmeans_cluster, r.total_sales) for i, r in enumerate(ranked)
    ]
