"""A projection fence: keeps costly per-row expressions evaluated once.

Catalyst substitutes column aliases into later projections and pushed-down filters. When a
costly expression (a JSON parse, a map of field types) is referenced by many later expressions,
that substitution evaluates it once per reference. Passing the rows through a generator
(``inline`` of a one-element array) is a boundary that neither projection collapsing nor filter
pushdown crosses, so everything computed below it is computed once per row. It adds no shuffle
and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def projection_fence(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


# Input splits (128 MB each by default) that are worth a shuffle to use more cores.
FEW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input of at most ``FEW_SPLITS`` partitions over the cluster's cores.

    A small export in one unsplittable file would otherwise run a costly per-row parse on one
    core. An input with more partitions is left as it is, whatever the number of cores, so a
    large table is never shuffled here. Streaming inputs are returned as they are.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without an RDD view (Spark Connect) leave the layout to the optimizer.
        return df
    return df.repartition(cores) if partitions < cores and partitions <= FEW_SPLITS else df


def bucket_count(df: DataFrame, minimum: int = 64) -> int:
    """How many range buckets to cut a column into: one per shuffle partition, at least ``minimum``.

    Scales with the cluster (shuffle partitions are sized to the data), so each bucket's sort
    stays a bounded slice however large the input.
    """
    return max(minimum, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(minimum))))


def beside(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row of ``df``.

    An equi-join on a constant with the one-row side broadcast: its size is one row.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), on="_one").drop(
        "_one"
    )


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (under the shared working folder) and read it back.

    One job, and the result's lineage starts at the written files, so a lost executor
    recomputes nothing before them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
