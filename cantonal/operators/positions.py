"""Global row positions in a given order, without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task. Instead the rows are
range-partitioned and sorted, numbered inside each partition and written once; each partition's
offset is the row count of all earlier ones (a table with one row per partition). Positions hold
after an executor loss, since they are worked out from the written numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantonal.operators.fence import materialize
from cantonal.session import run_dir

# monotonically_increasing_id keeps the partition above this bit and the row's place below it.
PARTITION_BIT = 33


def with_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ascending ``order`` (columns unique together)."""
    placed = (
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    placed = materialize(placed, run_dir(df.sparkSession, "positions"))
    placed = placed.withColumn("_part", F.shiftright("_id", PARTITION_BIT))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = F.col("_id") - F.shiftleft("_part", PARTITION_BIT)
    return placed.join(F.broadcast(offsets), on="_part").withColumn(name, F.col("_offset") + within).drop(
        "_part", "_id", "_offset"
    )


def assign_ids(df: DataFrame, order: str, start: int, name: str = "new_id") -> DataFrame:
    """Unique, consecutive ids ``start, start + 1, ...`` in ascending ``order``."""
    return with_positions(df, [order], "_pos").withColumn(name, F.lit(start).cast("bigint") + F.col("_pos")).drop("_pos")
