"""Canton segmentation by per-capita trade, and the reports built on it.

Pipeline (one shuffle over the facts, then entity-sized jobs with the keys carried throughout):

1. cleaned history -> nine sums per exact (province, canton);
2. inner join with the census population (identical rows once); cantons without a match or
   with a null or zero population are dropped;
3. rates per 10,000 inhabitants, standardised with the population deviation;
4. scores on the first two principal components;
5. k-means (k = 3) and the greedy Ward tree cut at k = 3, both numbered by smallest canton.

The canton table is checkpointed once it is small (one row per canton), so the iterative
model fits and the Ward rounds do not re-read the facts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantonal.functions.rates import per_capita, rates_array
from cantonal.operators.clustering import (
    cut_labels,
    kmeans,
    leaf_numbers,
    number_clusters,
    pca,
    project,
    silhouettes,
    standardize,
    total_sum_of_squares,
    ward_tree,
)
from cantonal.operators.fence import materialize
from cantonal.operators.sampling import random_pick
from cantonal.plans.history import cleaned_history, history_from_lines, read_history_table
from cantonal.plans.places import PLACE, distinct_population
from cantonal.schema import AMOUNT_SUM, MEASURES
from cantonal.session import ensure_checkpoint_dir, run_dir, table
from cantonal.sources.analysis import read_census, read_extracts
from cantonal.sources.history import drop_incomplete
from cantonal.sources.shapes import shape_columns

ALGORITHMS = ("kmeans", "ward")


def canton_rates(cleaned: DataFrame, population: DataFrame) -> DataFrame:
    """One row per matched canton: population, the nine sums and ``rates`` (array<double>)."""
    sums = cleaned.groupBy(*PLACE).agg(*[F.sum(m).cast(AMOUNT_SUM).alias(m) for m in MEASURES])
    pops = distinct_population(population)
    joined = sums.join(pops, on=PLACE, how="inner").where(
        F.col("population").isNotNull() & (F.col("population") != 0)
    )
    return joined.select(*PLACE, "population", *MEASURES, rates_array(MEASURES, "population").alias("rates"))


@dataclass
class Scores:
    """The checkpointed canton table with ``leaf``, ``rates``, ``z``, ``pc1``, ``pc2``."""

    cantons: DataFrame
    ratios: list[float]
    n: int


def canton_scores(spark: SparkSession, cleaned: DataFrame, population: DataFrame) -> Scores:
    """Rates, standardised rates and component scores per canton, written once to the run folder.

    The canton table is one row per canton: writing it (and reading it back) cuts the lineage
    to the facts, so the model fits and Ward rounds that follow never re-read them.
    """
    folder = run_dir(spark, "segmentation")
    rated = leaf_numbers(canton_rates(cleaned, population), PLACE)
    z = materialize(standardize(rated, "rates", dims=len(MEASURES)), os.path.join(folder, "z"))
    components, ratios = pca(z, "z", 2)
    pc1, pc2 = project("z", components)
    scored = materialize(z.withColumn("pc1", pc1).withColumn("pc2", pc2), os.path.join(folder, "scores"))
    return Scores(scored, ratios, scored.count())


def _keep(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a small entity-level frame to a fresh run folder and read it back."""
    return materialize(df, run_dir(spark, label))


def scores_from_root(spark: SparkSession, root: str) -> Scores:
    return canton_scores(spark, cleaned_history(spark, root), table(spark, root, "population"))


def ward_paths(spark: SparkSession, scores: Scores):
    leaves = scores.cantons.select(
        "leaf", F.lit(1).cast("long").alias("size"), F.array("pc1", "pc2").alias("centroid")
    )
    return ward_tree(spark, leaves)


def segment(spark: SparkSession, scores: Scores, k: int = 3) -> DataFrame:
    """One row per canton with totals, rates, scores and both cluster labels."""
    labelled, _ = kmeans(scores.cantons, PLACE, ["pc1", "pc2"], k)
    _, paths, n = ward_paths(spark, scores)
    ward = cut_labels(paths, n, [k]).select("leaf", F.col("labels")[0].alias("ward_cluster"))
    out = (
        scores.cantons.join(labelled.withColumnRenamed("cluster", "kmeans_cluster"), on=PLACE)
        .join(ward, on="leaf")
        .select(
            *PLACE,
            "population",
            "total_purchases",
            "total_sales",
            "rates",
            "pc1",
            "pc2",
            F.col("kmeans_cluster").cast("int"),
            F.col("ward_cluster").cast("int"),
        )
    )
    return out


def segmentation_from_root(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return _keep(spark, segment(spark, scores_from_root(spark, root), k), "segments")


def run_segmentation(spark: SparkSession, history: str, population: str, target: str, k: int = 3) -> DataFrame:
    """Entry point: read the history table and census extract, write the segment table."""
    hist = drop_incomplete(read_history_table(spark, history))
    seg = segment(spark, canton_scores(spark, hist, spark.read.parquet(population)), k)
    seg.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def canton_rates_from_files(spark: SparkSession, extracts: str, census: str) -> DataFrame:
    """Trade per 10,000 inhabitants of each canton, from folders of raw extract and census files."""
    counted, _ = read_extracts(spark, extracts)
    rates = canton_rates(counted, read_census(spark, census).where("population > 0"))
    return rates.select(*PLACE, "population", *[F.col("rates")[i].alias(f"{m}_rate") for i, m in enumerate(MEASURES)])


def run_segmentation_from_files(
    spark: SparkSession, extracts: str, census: str, target: str, rejects: str, k: int = 3
) -> DataFrame:
    """Entry point: segment cantons from raw files; extract lines that don't count go to ``rejects``."""
    counted, refused = read_extracts(spark, extracts)
    refused.write.mode("overwrite").parquet(rejects)
    population = read_census(spark, census).where("population > 0")
    segment(spark, canton_scores(spark, counted, population), k).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ----- jobs ---------------------------------------------------------------------------------


def canton_segmentation_job(spark: SparkSession, root: str) -> DataFrame:
    return segmentation_from_root(spark, root)


def standardized_canton_rates_job(spark: SparkSession, root: str) -> DataFrame:
    """Standardised per-capita rates ``z`` per canton."""
    cleaned = cleaned_history(spark, root)
    rated = canton_rates(cleaned, table(spark, root, "population"))
    return standardize(rated, "rates", dims=len(MEASURES)).select(*PLACE, "z")


def pca_variance_job(spark: SparkSession, root: str) -> DataFrame:
    """Explained-variance ratio of the nine components and its running total."""
    scores = scores_from_root(spark, root)
    rows = [(i + 1, r) for i, r in enumerate(scores.ratios)]
    ratios = spark.createDataFrame(rows, "component int, ratio double")
    running = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ratios.withColumn("cumulative", F.sum("ratio").over(running))


def pca_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return scores_from_root(spark, root).cantons.select(*PLACE, "pc1", "pc2")


def kmeans_sweep(
    spark: SparkSession, scores: Scores, ks: range = range(1, 10), seeds: tuple[int, ...] = (1, 2, 3)
) -> DataFrame:
    """Inertia and silhouette of k-means for each k."""
    points = scores.cantons.select("leaf", *PLACE, "pc1", "pc2")
    labels = None
    inertias = []
    for k in ks:
        labelled, cost = kmeans(points, PLACE, ["pc1", "pc2"], k, seeds=seeds)
        inertias.append((k, cost if k > 1 else total_sum_of_squares(points, ["pc1", "pc2"])))
        lab = labelled.select(*PLACE, F.col("cluster").alias(f"_k{k}"))
        labels = lab if labels is None else labels.join(lab, on=PLACE)
    with_labels = points.join(labels, on=PLACE).withColumn("labels", F.array(*[f"_k{k}" for k in ks]))
    sil = silhouettes(_keep(spark, with_labels, "kmeans-labels"), "leaf", ["pc1", "pc2"], "labels")
    ks_df = spark.createDataFrame(
        [(i, k, c) for i, (k, c) in enumerate(inertias)], "labeling int, k int, inertia double"
    )
    out = ks_df.join(sil, on="labeling", how="left").select(
        "k", "inertia", F.when(F.col("k") == 1, F.lit(0.0)).otherwise(F.col("silhouette")).alias("silhouette")
    )
    return out


def kmeans_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    return kmeans_sweep(spark, scores_from_root(spark, root))


def ward_linkage_job(spark: SparkSession, root: str) -> DataFrame:
    tree, _, _ = ward_paths(spark, scores_from_root(spark, root))
    return tree


def ward_clusters_job(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    scores = scores_from_root(spark, root)
    _, paths, n = ward_paths(spark, scores)
    labels = cut_labels(paths, n, [k]).select("leaf", F.col("labels")[0].alias("cluster"))
    return scores.cantons.join(labels, on="leaf").select(*PLACE, F.col("cluster").cast("int"))


def ward_sweep(spark: SparkSession, scores: Scores, ks: range = range(1, 10)) -> DataFrame:
    _, paths, n = ward_paths(spark, scores)
    labels = cut_labels(paths, n, list(ks))
    points = _keep(spark, scores.cantons.select("leaf", "pc1", "pc2").join(labels, on="leaf"), "ward-labels")
    sil = silhouettes(points, "leaf", ["pc1", "pc2"], "labels")
    ks_df = spark.createDataFrame([(i, k) for i, k in enumerate(ks)], "labeling int, k int")
    return ks_df.join(sil, on="labeling", how="left").select(
        "k", F.when(F.col("k") == 1, F.lit(0.0)).otherwise(F.coalesce("silhouette", F.lit(0.0))).alias("silhouette")
    )


def ward_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    return ward_sweep(spark, scores_from_root(spark, root))


def labelled_long(seg: DataFrame) -> DataFrame:
    """``(algorithm, cluster, ...)`` rows: each canton once per algorithm."""
    return seg.select(
        "*",
        F.inline(
            F.array(
                F.struct(F.lit("kmeans").alias("algorithm"), F.col("kmeans_cluster").alias("cluster")),
                F.struct(F.lit("ward").alias("algorithm"), F.col("ward_cluster").alias("cluster")),
            )
        ),
    )


def model_comparison(seg: DataFrame) -> DataFrame:
    """Both algorithms' silhouettes at the segmentation's k, rounded half-even to two decimals."""
    points = seg.select(
        F.struct(*PLACE).alias("id"), "pc1", "pc2", F.array("kmeans_cluster", "ward_cluster").alias("labels")
    )
    sil = silhouettes(points, "id", ["pc1", "pc2"], "labels")
    names = F.array(*[F.lit(a) for a in ALGORITHMS])
    return sil.select(
        F.element_at(names, F.col("labeling") + 1).alias("algorithm"),
        F.bround("silhouette", 2).alias("silhouette"),
    )


def model_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return model_comparison(segmentation_from_root(spark, root))


def cluster_sizes(seg: DataFrame) -> DataFrame:
    return labelled_long(seg).groupBy("algorithm", "cluster").agg(F.count(F.lit(1)).alias("cantons"))


def cluster_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return cluster_sizes(segmentation_from_root(spark, root))


def cluster_profiles(seg: DataFrame) -> DataFrame:
    """Unweighted mean of each per-capita rate per cluster of each algorithm."""
    long = labelled_long(seg)
    means = [F.avg(F.col("rates")[i]) for i in range(len(MEASURES))]
    return long.groupBy("algorithm", "cluster").agg(F.array(*means).alias("mean_rates"))


def cluster_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return cluster_profiles(segmentation_from_root(spark, root))


def clustered_canton_map(seg: DataFrame, canton_shapes: DataFrame) -> DataFrame:
    """Segmented cantons joined to every matching boundary row (exact place names)."""
    shapes = shape_columns(canton_shapes, PLACE)
    return seg.join(shapes, on=PLACE, how="inner").select(
        *PLACE, "population", "kmeans_cluster", "ward_cluster", "geometry_type", "coordinates"
    )


def clustered_canton_map_job(spark: SparkSession, root: str) -> DataFrame:
    return clustered_canton_map(segmentation_from_root(spark, root), table(spark, root, "canton_shapes"))


def top_populous_cantons(seg: DataFrame, canton_shapes: DataFrame, n: int = 10) -> DataFrame:
    """The n most populous segmented cantons that have a boundary (a canton counts once)."""
    with_shape = seg.join(canton_shapes.select(*PLACE).distinct(), on=PLACE, how="left_semi")
    top = with_shape.orderBy(F.col("population").desc(), *[F.col(c).asc() for c in PLACE]).limit(n)
    # At most n rows: ranking them needs no distribution.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("population").desc(), *[F.col(c).asc() for c in PLACE]))
    )
    return ranked.select(
        F.col("rank").cast("int"),
        *PLACE,
        "population",
        "kmeans_cluster",
        "total_purchases",
        "total_sales",
        per_capita(F.col("total_purchases"), F.col("population")).alias("rate_total_purchases"),
        per_capita(F.col("total_sales"), F.col("population")).alias("rate_total_sales"),
    )


def top_populous_cantons_job(spark: SparkSession, root: str) -> DataFrame:
    scores = scores_from_root(spark, root)
    labelled, _ = kmeans(scores.cantons, PLACE, ["pc1", "pc2"], 3)
    label = F.col("cluster").cast("int").alias("kmeans_cluster")
    segments = scores.cantons.join(labelled.select(*PLACE, label), on=PLACE)
    return top_populous_cantons(segments, table(spark, root, "canton_shapes"))


def canton_trade_map(history: DataFrame, canton_shapes: DataFrame) -> DataFrame:
    """Historical purchases and sales per exact canton attached to every canton boundary row."""
    sums = history.groupBy(*PLACE).agg(
        F.sum("total_purchases").cast(AMOUNT_SUM).alias("total_purchases"),
        F.sum("total_sales").cast(AMOUNT_SUM).alias("total_sales"),
    )
    shapes = shape_columns(canton_shapes, PLACE)
    # Null-safe on the shape side: a shape with a null name never matches a history place.
    return shapes.join(sums, on=PLACE, how="left").select(
        *PLACE, "geometry_type", "coordinates", "total_purchases", "total_sales"
    )


def canton_trade_map_job(spark: SparkSession, root: str) -> DataFrame:
    return canton_trade_map(history_from_lines(spark, root), table(spark, root, "canton_shapes"))


def silhouette_sampled(spark: SparkSession, scores: Scores, s: int = 100, seed: int = 0, k: int = 3) -> DataFrame:
    """Silhouette of the Ward clustering at k from a seeded sample of s cantons scored against all."""
    _, paths, n = ward_paths(spark, scores)
    labels = cut_labels(paths, n, [k])
    points = _keep(spark, scores.cantons.select("leaf", "pc1", "pc2").join(labels, on="leaf"), "ward-labels")
    sample = random_pick(points.select("leaf"), s, "leaf", seed=seed)
    sil = silhouettes(points, "leaf", ["pc1", "pc2"], "labels", sample=sample)
    return sil.select(F.col("scored").alias("sampled"), "silhouette")


def silhouette_sampled_job(spark: SparkSession, root: str) -> DataFrame:
    return silhouette_sampled(spark, scores_from_root(spark, root))


def ward_large_approx(spark: SparkSession, scores: Scores, k: int = 3, micro_clusters: int = 100) -> DataFrame:
    """Approximate Ward clusters for large entity counts, via weighted micro-clusters.

    Distributed k-means first compresses the entities into at most ``micro_clusters`` weighted
    centroids; the exact Ward tree of those (sizes as weights) is cut at k, and every entity
    takes its micro-cluster's label. Exact when ``micro_clusters`` is at least the entity count.
    """
    points = scores.cantons.select(*PLACE, "pc1", "pc2")
    m = min(micro_clusters, scores.n)
    micro, _ = kmeans(points, PLACE, ["pc1", "pc2"], m, seeds=(1,))
    micro = _keep(spark, micro.join(points, on=PLACE), "micro-clusters")
    leaves = micro.groupBy(F.col("cluster").cast("long").alias("leaf")).agg(
        F.count(F.lit(1)).alias("size"), F.array(F.avg("pc1"), F.avg("pc2")).alias("centroid")
    )
    _, paths, n = ward_tree(spark, leaves)
    labels = cut_labels(paths, n, [k]).select(F.col("leaf").alias("cluster"), F.col("labels")[0].alias("_ward"))
    labelled = micro.join(labels, on="cluster").select(*PLACE, F.col("cluster").alias("micro_cluster"), "_ward")
    return number_clusters(labelled, PLACE, "_ward", "cluster").select(*PLACE, "micro_cluster", "cluster")


def ward_large_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return ward_large_approx(spark, scores_from_root(spark, root))
