"""Fit canton segments on one year, keep the model, and place the trade of other years in it.

The model is a table of one row: the means and deviations of the rates, the principal components and
the mean scores of the clusters. ``place_in_segments`` needs nothing else, so later years are
measured by the year that the model was fitted on, in any later session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.operators.clustering import kmeans, pca, project
from cantonal.operators.fence import beside, materialize
from cantonal.plans.history import cleaned_history
from cantonal.plans.places import PLACE
from cantonal.plans.segmentation import canton_rates
from cantonal.schema import MEASURES
from cantonal.session import run_dir, table

MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, components array<array<double>>, "
    "clusters array<struct<cluster:int,scores:array<double>>>"
)
SCORES = ["pc1", "pc2"]


def _standardized(rates: Column, means: Column, deviations: Column) -> Column:
    """Rates by the model's means and deviations; one that was constant gives 0."""
    gaps = F.zip_with(rates, means, lambda x, m: x - m)
    return F.zip_with(gaps, deviations, lambda gap, sd: F.when(sd == 0, 0.0).otherwise(gap / sd))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def fit_segments(rated: DataFrame, path: str, k: int = 3) -> DataFrame:
    """Fit ``k`` segments to cantons with ``rates``, store the model at ``path`` and return the cantons.

    The cantons come back with their scores ``pc1`` and ``pc2`` and their ``cluster``.
    """
    spark = rated.sparkSession
    rated = materialize(rated, run_dir(spark, "rated"))
    rates = [F.col("rates")[i] for i in range(len(MEASURES))]
    stats = rated.agg(
        F.array(*[F.avg(r) for r in rates]).alias("means"), F.array(*[F.stddev_pop(r) for r in rates]).alias("deviations")
    )
    z = beside(rated, stats).withColumn("z", _standardized(F.col("rates"), F.col("means"), F.col("deviations")))
    z = materialize(z.drop("means", "deviations"), run_dir(spark, "standardized"))
    components, _ = pca(z, "z", len(SCORES))
    scored = z.withColumns(dict(zip(SCORES, project("z", components), strict=True)))
    labels, _ = kmeans(scored, PLACE, SCORES, k)
    placed = materialize(scored.drop("z").join(labels, PLACE), run_dir(spark, "segments"))
    centers = placed.groupBy("cluster").agg(F.array(*[F.avg(c) for c in SCORES]).alias("scores"))
    # One row per cluster.
    centers = centers.agg(F.array_sort(F.collect_list(F.struct("cluster", "scores"))).alias("clusters"))
    axes = F.array(*[F.array(*[F.lit(w) for w in axis]) for axis in components])
    model = beside(stats.withColumn("components", axes), centers)
    model.select("means", "deviations", "components", "clusters").coalesce(1).write.mode("overwrite").parquet(path)
    return placed


def place_in_segments(rated: DataFrame, path: str) -> DataFrame:
    """Scores and the nearest cluster of cantons with ``rates``, by the model at ``path``.

    Of clusters at the same distance, the smaller number counts.
    """
    model = rated.sparkSession.read.schema(MODEL_SCHEMA).parquet(path)
    rows = beside(rated, model).withColumn("z", _standardized(F.col("rates"), F.col("means"), F.col("deviations")))
    rows = rows.withColumns({c: _dot(F.col("z"), F.col("components")[i]) for i, c in enumerate(SCORES)})

    def distance(center: Column) -> Column:
        gaps = F.zip_with(F.array(*SCORES), center["scores"], lambda x, y: x - y)
        return F.struct(_dot(gaps, gaps).alias("distance"), center["cluster"].alias("cluster"))

    nearest = F.array_min(F.transform("clusters", distance))["cluster"]
    return rows.withColumn("cluster", nearest).drop("z", "means", "deviations", "components", "clusters")


def segment_shift(history: DataFrame, population: DataFrame, path: str, years: tuple[int, int] = (2020, 2021)) -> DataFrame:
    """The segment of each canton in two years, by a model of the first that is stored at ``path``.

    ``moved`` is null for cantons without trade in one of the years. Of several populations of a
    place, the largest counts.
    """
    people = population.groupBy(*PLACE).agg(F.max("population").alias("population")).where("population > 0")
    before, after = (canton_rates(history.where(F.col("year") == y), people) for y in years)
    placed = fit_segments(before, path), place_in_segments(after, path)
    sides = [
        rows.select(*PLACE, F.col("population").alias(f"_{y}"), *[F.col(c).alias(f"{c}_{y}") for c in [*SCORES, "cluster"]])
        for rows, y in zip(placed, years, strict=True)
    ]
    both = sides[0].join(sides[1], PLACE, "full")
    clusters = [F.col(f"cluster_{y}") for y in years]
    return both.select(
        *PLACE,
        F.coalesce(*[f"_{y}" for y in years]).alias("population"),
        *[f"{c}_{y}" for y in years for c in [*SCORES, "cluster"]],
        (clusters[0] != clusters[1]).alias("moved"),
    )


def segment_shift_job(spark: SparkSession, root: str) -> DataFrame:
    """Which cantons changed segment from 2020 to 2021."""
    model = f"{run_dir(spark, 'segment-model')}/model"
    return segment_shift(cleaned_history(spark, root), table(spark, root, "population"), model)
