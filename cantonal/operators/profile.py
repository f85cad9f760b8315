"""Data profiling: null counts, duplicate groups, descriptive statistics and box-plot figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantonal.operators.quantiles import exact_quantiles, quantile_columns, stack_columns


def null_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: ``column, data_type, non_null, nulls`` from a single aggregation pass.

    A floating-point NaN counts as null, as a data-frame profile would report it.
    """
    columns = columns or df.columns
    types = dict(df.dtypes)

    def missing(c: str):
        col = F.col(c)
        if types[c] in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    counts = df.agg(
        *[F.count_if(~missing(c)).alias(f"_nn_{i}") for i, c in enumerate(columns)],
        *[F.count_if(missing(c)).alias(f"_nu_{i}") for i, c in enumerate(columns)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"_nn_{i}").alias("non_null"),
                F.col(f"_nu_{i}").alias("nulls"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(rows))


def duplicate_rows(df: DataFrame, columns: list[str], chunk: int = 10000) -> DataFrame:
    """Every member of each group of two or more identical rows, with ``copies`` = group size.

    Nulls compare equal. Groups are counted with a partial aggregation, then each group is
    re-expanded into its members. A group is first split into chunks of at most ``chunk`` rows
    that are spread over the cluster, so one huge group is not emitted by one task.
    """
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    chunks = groups.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / F.lit(chunk)).cast("int"))).alias("_chunk")
    )
    spread = chunks.repartition(F.hash(*[F.col(c) for c in columns], F.col("_chunk")))
    size = F.least(F.lit(chunk).cast("bigint"), F.col("copies") - F.col("_chunk") * F.lit(chunk))
    members = spread.select("*", F.explode(F.sequence(F.lit(1), size.cast("int"))).alias("_member"))
    return members.select(*columns, "copies")


def _every_column(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """One row per column name, so that columns without any value keep their row."""
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias(name))


QUARTILES = {0.25: "q25", 0.5: "q50", 0.75: "q75"}


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    Statistics are over each column's non-null values, as doubles; std is null for one value.
    """
    long = stack_columns(df, columns)
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = quantile_columns(exact_quantiles(long, list(QUARTILES)), QUARTILES)
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    out = _every_column(df, columns, "column").join(moments.join(quartiles, on="column"), on="column", how="left")
    return out.select(
        "column", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    ).orderBy(order)


def box_stats(
    df: DataFrame,
    columns: list[str],
    whisker: float = 1.5,
    approximate: bool = False,
    accuracy: int = 10000,
    list_outliers: bool = True,
) -> DataFrame:
    """Quartiles, whiskers and outliers of each column, as a box plot draws them.

    A whisker ends at the farthest value within ``whisker`` IQR outside the box, or at the box
    edge when there is none. With ``approximate`` the quartiles come from ``percentile_approx``
    (rank error at most 1/accuracy); whiskers and outliers are then exact given those quartiles.
    ``list_outliers`` returns them as a sorted array - meant for small inputs such as group sums,
    since the array of one measure is built in one task - otherwise as a count, which any table
    size allows.
    """
    long = stack_columns(df, columns, name="measure")
    if approximate:
        quart = long.groupBy("measure").agg(
            F.count(F.lit(1)).alias("values"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        ).select(
            "measure",
            "values",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    else:
        quart = quantile_columns(
            exact_quantiles(long, [0.25, 0.5, 0.75], by="measure"),
            {0.25: "q1", 0.5: "median", 0.75: "q3"},
            by="measure",
        )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        "*",
        (F.col("q1") - F.lit(whisker) * iqr).alias("_low_fence"),
        (F.col("q3") + F.lit(whisker) * iqr).alias("_high_fence"),
    )
    # One row per measure: broadcasting the fences back to the values is bounded.
    marked = long.join(F.broadcast(fences), on="measure")
    v = F.col("value")
    outside = (v < F.col("_low_fence")) | (v > F.col("_high_fence"))
    outlier_agg = (
        F.sort_array(F.collect_list(F.when(outside, v))).alias("outliers")
        if list_outliers
        else F.count_if(outside).alias("outliers")
    )
    figures = marked.groupBy("measure").agg(
        F.min(F.when((v >= F.col("_low_fence")) & (v <= F.col("q1")), v)).alias("_wl"),
        F.max(F.when((v <= F.col("_high_fence")) & (v >= F.col("q3")), v)).alias("_wh"),
        outlier_agg,
    )
    out = fences.join(figures, on="measure").select(
        "measure",
        *(["values"] if approximate else []),
        "q1",
        "median",
        "q3",
        F.coalesce("_wl", "q1").alias("whisker_low"),
        F.coalesce("_wh", "q3").alias("whisker_high"),
        "outliers",
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("measure"))
    out = _every_column(df, columns, "measure").join(out, on="measure", how="left")
    empty = {"outliers": F.array().cast("array<double>") if list_outliers else F.lit(0)}
    empty |= {"values": F.lit(0)} if approximate else {}
    return out.withColumns({c: F.coalesce(c, none) for c, none in empty.items()}).orderBy(order)
