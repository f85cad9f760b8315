"""Exact quantiles by linear interpolation, computed without a single-task buffer.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer, which
does not hold for a whole fact table. Here only the values near the wanted ranks are sorted:

1. cut each column's value range just below and just above each approximate quantile;
2. count the values of each bucket at and between the cuts, which tells the exact ranks it holds;
3. a running count over the distinct values of the buckets with a wanted rank gives each of these
   values its exact rank interval;
4. for ``p``, the values at 0-based ranks ``floor(p (n - 1))`` and ``ceil(p (n - 1))`` are
   interpolated.

The values are read once for each of the first three steps, and few of them are shuffled. The cuts
only decide how many: with other cuts the quantiles are the same.

Each step is a bounded, deterministic DataFrame plan; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantonal.operators.fence import bucket_count


def stack_columns(df: DataFrame, columns: list[str], name: str = "column") -> DataFrame:
    """Long format ``(column, value double)`` of the non-null values of ``columns``."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def exact_quantiles(
    long: DataFrame,
    probs: list[float],
    by: str = "column",
    buckets: int | None = None,
) -> DataFrame:
    """Exact interpolated quantiles by a distributed running count (see the module notes)."""
    # A bucket around a quantile holds less than one in ``buckets`` of the values.
    accuracy = 10 * (buckets or bucket_count(long))
    cut_points = [min(max(p + side / accuracy, 0.0), 1.0) for p in probs for side in (-2, 2)]
    bounds = long.groupBy(by).agg(F.percentile_approx("value", cut_points, accuracy).alias("_bounds"))
    # A value equal to a cut has its own bucket: a frequent value doesn't bring those before it into its task.
    cuts = [F.col("_bounds")[i] for i in range(len(cut_points))]
    passed = [F.when(cut < F.col("value"), 2).when(cut == F.col("value"), 1).otherwise(0) for cut in cuts]
    # One row per column: small, so broadcasting it beside the values is safe.
    placed = long.join(F.broadcast(bounds), on=by).select(by, "value", sum(passed, F.lit(0)).alias("_bucket"))
    every = Window.partitionBy(by)
    earlier = every.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    sizes = sizes.select(
        "*",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(every).alias("_total"),
    )
    # The buckets that hold the low or the high rank of a quantile: at most two for each.
    targets = (
        sizes.select("*", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
        .withColumn("_pos", F.col("p") * (F.col("_total") - 1))
        .withColumns({"_lo": F.floor("_pos").cast("long"), "_hi": F.ceil("_pos").cast("long")})
        .where((F.col("_offset") <= F.col("_hi")) & (F.col("_lo") < F.col("_offset") + F.col("_size")))
        .select(by, "_bucket", "_offset", "p", "_pos", "_lo", "_hi")
    )
    near = placed.join(F.broadcast(targets), [by, "_bucket"], "left_semi")
    counts = near.groupBy(by, "_bucket", "value").agg(F.count(F.lit(1)).alias("_n"))
    within = Window.partitionBy(by, "_bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counts.withColumn("_cum_in_bucket", F.sum("_n").over(within))
    end = F.col("_offset") + F.col("_cum_in_bucket")
    positioned = ranked.join(F.broadcast(targets), [by, "_bucket"]).select(
        "*", (end - F.col("_n")).alias("_first"), end.alias("_end")
    )
    lo_in = (F.col("_first") <= F.col("_lo")) & (F.col("_lo") < F.col("_end"))
    hi_in = (F.col("_first") <= F.col("_hi")) & (F.col("_hi") < F.col("_end"))
    found = (
        positioned.where(lo_in | hi_in)
        .groupBy(by, "p", "_pos", "_lo")
        .agg(F.max(F.when(lo_in, F.col("value"))).alias("_v_lo"), F.max(F.when(hi_in, F.col("value"))).alias("_v_hi"))
    )
    value = F.col("_v_lo") + (F.col("_pos") - F.col("_lo")) * (F.col("_v_hi") - F.col("_v_lo"))
    return found.select(by, "p", value.alias("value"))


def quantile_columns(quantiles: DataFrame, names: dict[float, str], by: str = "column") -> DataFrame:
    """Pivot ``(by, p, value)`` rows to one row per ``by`` with a column per probability."""
    return quantiles.groupBy(by).agg(
        *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name) for p, name in names.items()]
    )
