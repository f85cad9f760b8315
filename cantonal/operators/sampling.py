"""Repeatable random picks, overall or per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _draw(key: str, seed: int):
    # A 64-bit hash of (seed, key) is a random permutation key that depends on neither row order
    # nor partitioning; the key itself breaks the (astronomically rare) hash ties.
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col(key))


def random_pick(df: DataFrame, n: int, key: str, by: list[str] | None = None, seed: int = 0) -> DataFrame:
    """Pick ``min(n, group size)`` distinct rows uniformly at random per group (or overall).

    Rows are ranked by a seeded hash of their unique ``key``. Per group, ``row_number() <= n``
    lets Spark keep at most ``n`` rows per group inside each task before the shuffle (window
    group limit), so a group holding a third of all rows costs no more than any other.
    """
    draw = _draw(key, seed)
    if not by:
        return df.orderBy(draw, F.col(key)).limit(n)
    w = Window.partitionBy(*by).orderBy(draw, F.col(key))
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") <= n).drop("_pick")
