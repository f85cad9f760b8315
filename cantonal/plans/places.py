"""Place dimensions: the canton lookup, populations, per-capita rates and unmatched places.

Place names are matched exactly everywhere (case, accents, encoding and blanks matter); the
dimension tables are small and fixed, but they are joined with ordinary equi-joins and left to
the optimizer's size-checked broadcast rather than forced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.functions.rates import rates_array
from cantonal.functions.text import plain_name
from cantonal.plans.history import cleaned_history, history_from_lines
from cantonal.schema import MEASURES
from cantonal.session import table

PLACE = ["province", "canton"]


def distinct_population(population: DataFrame) -> DataFrame:
    """Population rows with identical rows counted once."""
    return population.select(*PLACE, "population").distinct()


def place_dimension(lookup: DataFrame, population: DataFrame) -> DataFrame:
    """Distinct (province, canton) of the lookup with the census population (largest if several)."""
    places = lookup.select(*PLACE).distinct()
    pops = population.where(F.col("province").isNotNull() & F.col("canton").isNotNull()).groupBy(*PLACE).agg(
        F.max("population").alias("population")
    )
    return places.join(pops, on=PLACE, how="left").select(*PLACE, "population")


def place_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return place_dimension(table(spark, root, "canton_lookup"), table(spark, root, "population"))


def province_population(population: DataFrame) -> DataFrame:
    """Canton populations added up per exact province text (null province is one group)."""
    return population.groupBy("province").agg(
        F.sum("population").cast("bigint").alias("population"), F.count(F.lit(1)).alias("cantons")
    )


def province_population_job(spark: SparkSession, root: str) -> DataFrame:
    return province_population(table(spark, root, "population"))


def province_per_capita_rates(cleaned: DataFrame, population: DataFrame) -> DataFrame:
    """Province sums of the nine measures per 10,000 inhabitants of the province."""
    sums = cleaned.groupBy("province").agg(*[F.sum(m).alias(m) for m in MEASURES])
    pops = population.groupBy("province").agg(F.sum("population").cast("bigint").alias("population"))
    joined = sums.join(pops, on="province", how="inner")
    return joined.select("province", "population", rates_array(MEASURES, "population").alias("rates"))


def province_per_capita_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return province_per_capita_rates(cleaned_history(spark, root), table(spark, root, "population"))


def unmatched_places(history: DataFrame, population: DataFrame, shapes: DataFrame) -> DataFrame:
    """History places with no exact population row or no exact boundary, with their row counts."""
    places = (
        history.where(F.col("province").isNotNull() & F.col("canton").isNotNull())
        .groupBy(*PLACE)
        .agg(F.count(F.lit(1)).alias("history_rows"))
    )
    no_population = places.join(population.select(*PLACE).distinct(), on=PLACE, how="left_anti")
    no_shape = places.join(shapes.select(*PLACE).distinct(), on=PLACE, how="left_anti")
    return no_population.select(*PLACE, F.lit("population").alias("missing_in"), "history_rows").unionByName(
        no_shape.select(*PLACE, F.lit("shapes").alias("missing_in"), "history_rows")
    )


def unmatched_places_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_places(
        history_from_lines(spark, root), table(spark, root, "population"), table(spark, root, "canton_shapes")
    )


def place_name_repair(lookup: DataFrame, *named: DataFrame) -> DataFrame:
    """Every spelling of a place in the ``named`` tables with the lookup entry that it means.

    ``match`` is ``exact``, ``repaired`` (one entry has the same ``plain_name`` parts), ``ambiguous``
    (several have) or ``none``, also for places with a null part. Each table is reduced to its
    distinct places before they meet.
    """
    spellings = reduce(DataFrame.union, [t.select(*PLACE).distinct() for t in named]).distinct()
    entries = lookup.select(*PLACE).dropna().distinct()
    plain = [plain_name(F.col(c)).alias(f"_{c}") for c in PLACE]
    by_name = entries.groupBy(*plain).agg(
        F.count(F.lit(1)).alias("_entries"), *[F.min(c).alias(f"lookup_{c}") for c in PLACE]
    )
    found = (
        spellings.select(*PLACE, *plain)
        .join(entries.withColumn("_exact", F.lit(True)), PLACE, "left")
        .join(by_name, [f"_{c}" for c in PLACE], "left")
    )
    match = (
        F.when(F.col("_exact"), "exact").when(F.col("_entries") == 1, "repaired").when(F.col("_entries") > 1, "ambiguous")
    )
    means = [
        F.when(F.col("_exact"), F.col(c)).when(F.col("_entries") == 1, F.col(f"lookup_{c}")).alias(f"lookup_{c}")
        for c in PLACE
    ]
    return found.select(*PLACE, F.coalesce(match, F.lit("none")).alias("match"), *means)


def place_name_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """The lookup entry of every spelling in the declarations, stored totals, census and boundaries."""
    named = ["declarations", "opening_totals", "population", "canton_shapes"]
    return place_name_repair(table(spark, root, "canton_lookup"), *[table(spark, root, t) for t in named])


# Result SQL (DuckDB dialect) over views named after the tables, for tests.
PLACE_DIMENSION_SQL = """
SELECT l.province, l.canton, p.population
FROM (SELECT DISTINCT province, canton FROM canton_lookup) l
LEFT JOIN (SELECT province, canton, max(population) AS population FROM population
           GROUP BY province, canton) p
  ON l.province = p.province AND l.canton = p.canton
"""

PROVINCE_POPULATION_SQL = """
SELECT province, CAST(sum(population) AS BIGINT) AS population, count(*) AS cantons
FROM population
GROUP BY province
"""
