"""Feature scaling, principal components, k-means, silhouettes and Ward clustering on Spark.

Entities (cantons) are rows keyed by their own columns throughout; nothing relies on row order.
The inputs of this module are entity tables - one row per entity, already aggregated from the
facts - so their size is the number of entities, not of facts.

* ``standardize``: z-scores with the population deviation (a constant feature becomes 0).
* ``pca``: MLlib ``PCA`` (a distributed covariance, then a small eigen-decomposition); each
  component is signed so that its largest-magnitude loading is positive.
* ``kmeans``: MLlib ``KMeans`` run to convergence (tolerance 0), best of several seeds by cost;
  clusters are numbered by their smallest entity key.
* ``silhouettes``: exact mean silhouette on unsquared Euclidean distance for many labelings at
  once, from one pass over the entity pairs.
* ``ward_tree``: the greedy Ward merge tree, in rounds that merge all reciprocal nearest
  neighbours at once (exact for Ward, whose linkage is reducible).

The exact silhouette and the Ward tree compare every pair of entities, block by block, so their
work grows with the square of the entity count. The sampled silhouette and the micro-cluster
Ward grow linearly.
"""

from __future__ import annotations

import math
import os
import uuid
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cantonal.operators.fence import beside, materialize
from cantonal.operators.positions import with_positions
from cantonal.session import run_dir

# Entities in one block of a pairwise comparison.
BLOCK_ROWS = 1000


def _dims(df: DataFrame, column: str) -> int:
    return df.select(F.max(F.size(column))).first()[0] or 0


def standardize(df: DataFrame, column: str, out: str = "z", dims: int | None = None) -> DataFrame:
    """Z-score each position of array column ``column`` over the rows, population deviation."""
    dims = dims if dims is not None else _dims(df, column)
    stats = df.agg(
        F.array(*[F.avg(F.col(column)[i]) for i in range(dims)]).alias("_mean"),
        F.array(*[F.stddev_pop(F.col(column)[i]) for i in range(dims)]).alias("_sd"),
    )
    z = [
        F.when(F.col("_sd")[i] == 0, F.lit(0.0)).otherwise((F.col(column)[i] - F.col("_mean")[i]) / F.col("_sd")[i])
        for i in range(dims)
    ]
    return beside(df, stats).withColumn(out, F.array(*z)).drop("_mean", "_sd")


def pca(df: DataFrame, column: str, k: int) -> tuple[list[list[float]], list[float]]:
    """Principal axes (unit loadings, sign-fixed) and explained-variance ratios of all components.

    Returns ``(components[k][dims], ratios[dims])``. The data are centred by MLlib's covariance.
    """
    dims = _dims(df, column)
    vectors = df.select(array_to_vector(F.col(column)).alias("_features"))
    model = PCA(k=dims, inputCol="_features", outputCol="_pca").fit(vectors)
    pc = model.pc.toArray()  # dims x dims, one column per component
    components = []
    for j in range(k):
        axis = [float(pc[i, j]) for i in range(dims)]
        largest = max(range(dims), key=lambda i: abs(axis[i]))
        if axis[largest] < 0:
            axis = [-a for a in axis]
        components.append(axis)
    ratios = [float(r) for r in model.explainedVariance.toArray()]
    return components, ratios


def project(column: str, components: list[list[float]]) -> list[Column]:
    """Dot products of array column ``column`` with each component, as column expressions."""
    return [
        reduce(lambda a, b: a + b, [F.col(column)[i] * F.lit(w) for i, w in enumerate(axis)])
        for axis in components
    ]


def number_clusters(labelled: DataFrame, keys: list[str], raw: str, out: str) -> DataFrame:
    """Renumber cluster labels 0, 1, ... in the order of each cluster's smallest entity key."""
    firsts = labelled.groupBy(raw).agg(F.min(F.struct(*keys)).alias("_first"))
    # One row per cluster: ranking them needs no distribution.
    ranked = firsts.select(raw, (F.row_number().over(Window.orderBy("_first")) - 1).cast("int").alias(out))
    return labelled.join(F.broadcast(ranked), on=raw).drop(raw)


def kmeans(
    points: DataFrame,
    keys: list[str],
    features: list[str],
    k: int,
    seeds: tuple[int, ...] = (1, 2, 3),
    max_iter: int = 300,
) -> tuple[DataFrame, float]:
    """k-means labels ``cluster`` (numbered by smallest key) and the inertia of the best seed.

    Runs to convergence (tolerance 0; a run that needs more than ``max_iter`` steps gets more), so every point is nearer its own cluster mean than any
    other. ``k = 1`` needs no model: one cluster, inertia is the total sum of squares.
    """
    vec = points.select(*keys, *features, array_to_vector(F.array(*features)).alias("_features")).cache()
    try:
        if k == 1:
            return vec.select(*keys, F.lit(0).alias("cluster")), total_sum_of_squares(points, features)
        best = None
        for seed in seeds:
            limit = max_iter
            while True:
                model = KMeans(
                    k=k, seed=seed, maxIter=limit, tol=0.0, featuresCol="_features", predictionCol="_raw"
                ).fit(vec)
                if model.summary.numIter < limit:
                    break
                limit *= 4
            cost = model.summary.trainingCost
            if best is None or cost < best[1] - 1e-12:
                best = (model, cost)
        model, cost = best
        labelled = model.transform(vec).select(*keys, "_raw")
        return number_clusters(labelled, keys, "_raw", "cluster"), float(cost)
    finally:
        vec.unpersist()


def total_sum_of_squares(points: DataFrame, features: list[str]) -> float:
    stats = points.agg(*[F.var_pop(f).alias(f) for f in features], F.count(F.lit(1)).alias("_n")).first()
    return float(sum((stats[f] or 0.0) for f in features) * stats["_n"])


def _blocks(n: int) -> int:
    return max(1, math.ceil(n / BLOCK_ROWS))


def _distance_sums(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Sums of distances from each point of one block to each cluster's members in another, per labeling."""
    names = ["_i", "_c", "_own", "_other", "_sum", "_count"]
    if left.empty or right.empty:
        return pd.DataFrame(columns=names)
    x, y = np.stack(left["_x"].to_list()), np.stack(right["_x"].to_list())
    gaps = np.sqrt(sum((x[:, None, d] - y[None, :, d]) ** 2 for d in range(x.shape[1])))
    own, other = np.stack(left["_l"].to_list()), np.stack(right["_l"].to_list())
    parts = []
    for c in range(own.shape[1]):
        order = np.argsort(other[:, c], kind="stable")
        clusters, starts, counts = np.unique(other[order, c], return_index=True, return_counts=True)
        sums = np.add.reduceat(gaps[:, order], starts, axis=1)
        k = len(clusters)
        columns = [
            np.repeat(left["_i"].to_numpy(), k), c, np.repeat(own[:, c], k), np.tile(clusters, len(x)),
            sums.ravel(), np.tile(counts, len(x)),
        ]
        parts.append(pd.DataFrame(dict(zip(names, columns))))
    return pd.concat(parts)


def silhouettes(
    points: DataFrame,
    id_column: str,
    features: list[str],
    labels: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Mean silhouette per labeling: ``(labeling, silhouette, scored)``.

    ``labels`` is an array<int> column: one label per labeling (e.g. one per k). For each scored
    point, ``a`` is its mean distance to the other members of its cluster, ``b`` the least mean
    distance to another cluster; a point alone in its cluster scores 0, and a labeling with a
    single cluster scores 0. ``sample`` (ids) restricts the scored points; distances are always
    to all points.
    """
    blocks = _blocks(points.count())
    key = F.to_json(F.struct(id_column))
    row = [key.alias("_i"), F.array(*features).alias("_x"), F.col(labels).alias("_l")]
    block = F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    scored = points if sample is None else points.join(sample.select(id_column), on=id_column)
    left = scored.select(*row, block.alias("_left"), every_block.alias("_right"))
    right = points.select(*row, block.alias("_right"), every_block.alias("_left"))
    sums = left.groupBy("_left", "_right").cogroup(right.groupBy("_left", "_right")).applyInPandas(
        _distance_sums, "_i string, _c int, _own int, _other int, _sum double, _count long"
    )
    # A point is at distance 0 from itself and doesn't count as a member beside itself.
    others = F.sum("_count") - F.when(F.col("_own") == F.col("_other"), 1).otherwise(0)
    means = sums.groupBy("_i", "_c", "_own", "_other").agg(F.try_divide(F.sum("_sum"), others).alias("_mean"))
    per_point = means.groupBy("_i", "_c").agg(
        F.max(F.when(F.col("_own") == F.col("_other"), F.col("_mean"))).alias("_a"),
        F.min(F.when(F.col("_own") != F.col("_other"), F.col("_mean"))).alias("_b"),
    )
    s = (
        F.when(F.col("_a").isNull() | F.col("_b").isNull(), F.lit(0.0))
        .otherwise(F.try_divide(F.col("_b") - F.col("_a"), F.greatest("_a", "_b")))
    )
    s = F.coalesce(s, F.lit(0.0))
    return per_point.groupBy(F.col("_c").alias("labeling")).agg(
        F.avg(s).alias("silhouette"), F.count(F.lit(1)).alias("scored")
    )


# ----- Ward ---------------------------------------------------------------------------------


# One round of reciprocal-nearest-neighbour Ward merging over the active clusters in {view}. Each
# cluster ``c`` starts with the fields that order it: the height it was made at, and a rank among
# clusters of that height. Every cluster's nearest neighbour is found block by block, equal heights
# going to the neighbour that comes first. Two rows for one pair mean that each is the other's
# nearest neighbour, and they merge; a cluster with one row stays as it is. Ranks stay below {span},
# so new ids are unique, and the text is the same in each round, so Spark compiles it once.
WARD_ROUND_SQL = """
WITH a AS (
  SELECT c AS a, pmod(xxhash64(c.cid), {blocks}) AS i, explode(sequence(0L, {blocks} - 1L)) AS j FROM {view}
),
b AS (
  SELECT c AS b, pmod(xxhash64(c.cid), {blocks}) AS j, explode(sequence(0L, {blocks} - 1L)) AS i FROM {view}
),
pairs AS (
  SELECT a, b,
         sqrt(2.0D * a.size * b.size / (a.size + b.size))
           * sqrt(aggregate(zip_with(a.centroid, b.centroid, (x, y) -> (x - y) * (x - y)), 0.0D, (s, v) -> s + v)) AS h
  FROM a JOIN b ON a.i = b.i AND a.j = b.j AND a.a.cid <> b.b.cid
),
nearest AS (SELECT a, min(struct(h, b)) AS nn FROM pairs GROUP BY a),
grouped AS (
  SELECT count(*) = 2 AS merges, min(struct(a AS l, nn.b AS r, greatest(nn.h, a.made, nn.b.made) AS h)) AS p
  FROM nearest GROUP BY least(a.cid, nn.b.cid), greatest(a.cid, nn.b.cid)
)
SELECT
  CASE WHEN merges THEN named_struct(
    'made', p.h,
    'rank', p.l.rank,
    'depth', greatest(if(p.l.made = p.h, p.l.depth + 1, 0), if(p.r.made = p.h, p.r.depth + 1, 0)),
    'cid', (greatest(p.l.cid, p.r.cid) div {span} + 1) * {span} + p.l.rank,
    'size', p.l.size + p.r.size,
    'centroid', zip_with(p.l.centroid, p.r.centroid, (x, y) -> x + (y - x) * (p.r.size / (p.l.size + p.r.size)))
  ) ELSE p.l END AS c,
  CASE WHEN merges THEN p END AS pair
FROM grouped
"""


def merge_copies(leaves: DataFrame, n: int, folder: str) -> tuple[DataFrame | None, DataFrame, int]:
    """The merges at height 0, which come first: those of leaves at the same point.

    Returns the merges ``(number, left, right, height)`` (None without copies), one cluster per
    distinct point ``(cid, size, centroid)`` under its number, and how many merges there are.

    With ties going to the smaller pair, the m leaves of a point form a queue: its first two
    clusters merge, and the new one joins the end. So merge t takes places 2t - 1 and 2t and fills
    place m + t, and the merges of all points are numbered in the order of their left clusters.
    Each pass numbers the merges whose left cluster the pass before numbered, about half as many
    as before, so even a point that holds most leaves takes a logarithmic number of passes.
    """
    points = leaves.groupBy("centroid").agg(
        F.min("leaf").alias("first"), F.count(F.lit(1)).alias("m"), F.sum("size").cast("double").alias("size")
    )
    points = materialize(points, os.path.join(folder, "points"))
    copied = points.where("m > 1")
    if copied.isEmpty():
        return None, points.select(F.col("first").alias("cid"), "size", "centroid"), 0
    in_line = with_positions(leaves.join(copied.select("centroid", "first", "m"), on="centroid"), ["first", "leaf"], "at")
    in_line = materialize(in_line.select("first", "m", "leaf", "at"), os.path.join(folder, "copies"))
    starts = in_line.where("leaf = first").select("first", F.col("at").alias("start"))
    newest = in_line.join(starts, on="first").select(
        "first", "m", (F.col("at") - F.col("start") + 1).alias("place"), F.col("leaf").alias("number")
    )
    places, merged = [newest], 0
    while True:
        lefts = with_positions(newest.where("place % 2 = 1 AND place < 2 * m - 1"), ["number"], "at")
        made = lefts.select(
            "first", "m", F.expr("m + (place + 1) div 2").alias("place"), (F.col("at") + n + merged).alias("number")
        )
        newest = materialize(made, os.path.join(folder, f"copies-pass={len(places)}"))
        count = newest.count()
        if not count:
            break
        places.append(newest)
        merged += count
    line = reduce(DataFrame.unionByName, places)
    pairs = line.where("place < 2 * m - 1").groupBy("first", F.expr("(place + 1) div 2").alias("t")).agg(
        F.min("number").alias("left"), F.max("number").alias("right")
    )
    new = line.where("place > m").select("first", (F.col("place") - F.col("m")).alias("t"), "number")
    merges = new.join(pairs, on=["first", "t"]).select("number", "left", "right", F.lit(0.0).alias("height"))
    tops = line.where("place = 2 * m - 1").select("first", "number")
    clusters = points.join(tops, on="first", how="left").select(
        F.coalesce("number", "first").alias("cid"), "size", "centroid"
    )
    return merges, clusters, merged


def ward_tree(spark: SparkSession, leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The greedy Ward merge tree of weighted points.

    ``leaves``: ``(leaf long, size long, centroid array<double>)`` with leaves numbered 0..n-1.
    Returns ``(merges, paths, n)``: merges ``(step, left, right, height, size)`` with the cluster
    made at step s numbered n + s - 1, and paths ``(leaf, path)`` listing, bottom-up, every
    cluster the leaf was merged into.

    Leaves at the same point merge first (``merge_copies``). Then each round finds every cluster's
    nearest neighbour by Ward height, merges every reciprocal pair, and writes the new active set.
    Ward's linkage is reducible, so this yields the greedy tree (Murtagh 1983), whose steps are
    the merges in the order of their heights. No task holds more than two blocks of clusters.

    Equal heights go to the smaller pair. Only among clusters that were themselves merged at one
    and the same height above 0 does the one with the first left member count as the smaller.
    """
    folder = run_dir(spark, "ward")
    n = leaves.count()
    copies, clusters, merged = merge_copies(leaves, n, folder)
    cluster = F.struct(
        F.lit(0.0).alias("made"), F.col("cid").alias("rank"), F.lit(0).alias("depth"), "cid", "size", "centroid"
    )
    active = materialize(clusters.select(cluster.alias("c")), os.path.join(folder, "clusters"))
    remaining = n - merged
    rounds = []
    while remaining > 1:
        view = f"ward_active_{uuid.uuid4().hex}"
        active.select("c").createOrReplaceTempView(view)
        state = spark.sql(WARD_ROUND_SQL.format(view=view, span=f"{2 * n}L", blocks=f"{_blocks(remaining)}L"))
        # The write cuts the lineage and observes how many merges the round made.
        observed = Observation(f"ward_round_{uuid.uuid4().hex}")
        state = state.observe(observed, F.count_if(F.col("pair").isNotNull()).alias("merged"))
        active = materialize(state, os.path.join(folder, f"round={len(rounds)}"))
        spark.catalog.dropTempView(view)
        rounds.append(active.where(F.col("pair").isNotNull()))
        remaining -= observed.get["merged"]
    parts = [] if copies is None else [copies]
    if rounds:
        parts.append(_numbered(reduce(DataFrame.unionByName, rounds), n + merged))
    if not parts:
        none = spark.createDataFrame([], "step int, left int, right int, height double, size int")
        return none, leaves.select("leaf", F.array().cast("array<long>").alias("path")), n
    merges = materialize(reduce(DataFrame.unionByName, parts), os.path.join(folder, "merges"))
    # A leaf gains at most one ancestor a round, and one for each halving of its point's copies.
    depth = len(rounds) + (merged.bit_length() + 1 if merged else 0)
    edges = merges.select(F.col("number").alias("new"), F.col("left").alias("a"), F.col("right").alias("b"))
    paths = materialize(
        ancestor_paths(leaves.select("leaf"), edges, depth, os.path.join(folder, "paths")), os.path.join(folder, "leaf-paths")
    )
    sizes = paths.join(leaves.select("leaf", "size"), on="leaf").select(F.explode("path").alias("number"), "size")
    tree = merges.join(sizes.groupBy("number").agg(F.sum("size").alias("size")), on="number").select(
        (F.col("number") - n + 1).cast("int").alias("step"),
        F.col("left").cast("int"),
        F.col("right").cast("int"),
        "height",
        F.col("size").cast("int"),
    )
    return tree, paths, n


def _numbered(merged: DataFrame, first: int) -> DataFrame:
    """Number the merges of all rounds from ``first`` on, by height and then by the smaller pair."""
    order = {"height": "pair.h", "depth": "c.depth"}
    order |= {f"{side}_{key}": f"pair.{side}.{key}" for side in "lr" for key in ("made", "rank")}
    flat = merged.select(
        F.col("c.cid").alias("new"), F.col("pair.l.cid").alias("l"), F.col("pair.r.cid").alias("r"),
        *[F.col(path).alias(name) for name, path in order.items()],
    )
    placed = with_positions(flat, list(order), "at").withColumn("number", F.col("at") + first)
    for side in "lr":
        # Clusters from before the first round have their number for an id.
        numbers = placed.select(F.col("new").alias(side), F.col("number").alias(f"{side}_number"))
        placed = placed.join(numbers, on=side, how="left")
    ends = [F.coalesce("l_number", "l"), F.coalesce("r_number", "r")]
    return placed.select("number", F.least(*ends).alias("left"), F.greatest(*ends).alias("right"), "height")


def ancestor_paths(leaves: DataFrame, merges: DataFrame, depth: int, folder: str) -> DataFrame:
    """``(leaf, path)``: every cluster each leaf was merged into, bottom-up, by pointer doubling.

    Each node starts with its parent; every step appends the path of the last known ancestor,
    doubling the known length, so ``ceil(log2(depth)) + 1`` joins cover trees of ``depth``
    levels (a leaf gains at most one ancestor per merge round).
    """
    edges = merges.select(F.explode(F.array("a", "b")).alias("node"), F.array(F.col("new")).alias("path"))
    steps = max(1, math.ceil(math.log2(max(depth, 1)))) + 1
    for i in range(steps):
        last = edges.select(F.col("node").alias("_last"), F.col("path").alias("_more"))
        edges = (
            edges.withColumn("_last", F.element_at("path", -1))
            .join(last, on="_last", how="left")
            .select("node", F.concat("path", F.coalesce("_more", F.array().cast("array<long>"))).alias("path"))
        )
        edges = materialize(edges, os.path.join(folder, f"step={i}"))
    return leaves.join(edges, leaves["leaf"] == edges["node"], "left").select(
        "leaf", F.coalesce("path", F.array().cast("array<long>")).alias("path")
    )


def cut_labels(paths: DataFrame, n: int, ks: list[int]) -> DataFrame:
    """``(leaf, labels array<int>)``: for each k, clusters numbered by their smallest leaf."""

    def node(k: int) -> Column:
        return F.coalesce(F.array_max(F.filter("path", lambda x: x <= F.lit(2 * n - k - 1))), F.col("leaf"))

    long = paths.select("leaf", F.posexplode(F.array(*[node(k) for k in ks])).alias("cut", "node"))
    firsts = long.groupBy("cut", "node").agg(F.min("leaf").alias("first"))
    # At most k rows per cut.
    label = (F.row_number().over(Window.partitionBy("cut").orderBy("first")) - 1).cast("int")
    labelled = long.join(firsts.select("cut", "node", label.alias("label")), on=["cut", "node"])
    in_order = F.array_sort(F.collect_list(F.struct("cut", "label")))
    return labelled.groupBy("leaf").agg(F.transform(in_order, lambda x: x["label"]).alias("labels"))


def leaf_numbers(entities: DataFrame, keys: list[str]) -> DataFrame:
    """Number entities 0..n-1 by their keys ascending (an entity table, one row per entity)."""
    return with_positions(entities, keys, "leaf")
