"""Check the declaration topic against the source table.

Finds what capture lost, published more than once, published with other values, or published of
declarations that are gone since. Messages are first brought down to one row per declaration, so
an id that was published very often costs no more than others in the join with the source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.operators.fence import materialize, spread
from cantonal.session import run_dir, table
from cantonal.sources.messages import declared_values, published_values

POSITIONS = "array<struct<partition:int,offset:bigint>>"


def unreadable_messages(messages: DataFrame) -> DataFrame:
    """Messages that name no declaration, with partition, offset and reason."""
    return published_values(messages).where("reason IS NOT NULL").select("partition", "offset", "reason")


def capture_audit(declarations: DataFrame, published: DataFrame) -> DataFrame:
    """One row per id that isn't published exactly once with the values of its declaration.

    ``published`` holds the rows of ``published_values`` and is read twice. ``state`` is the first
    that applies: ``missing`` (no message), ``unknown`` (no declaration), ``altered`` (a message has
    other values) or ``repeated``. Ids below the smallest published one count as no longer held by
    the topic; if nothing is published, every declaration is missing. A position that is delivered
    twice is one message.
    """
    readable = published.where("id IS NOT NULL")
    oldest = readable.agg(F.min("id")).first()[0]
    if oldest is not None:
        declarations = declarations.where(F.col("id") >= oldest)
    # All messages of an id say the same if the least and the greatest of them are equal.
    by_id = readable.groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("partition", "offset"))).cast(POSITIONS).alias("positions"),
        F.min("typed").alias("typed"),
        F.min("said").alias("least"),
        F.max("said").alias("most"),
    )
    declared = declarations.select("id", declared_values().alias("declared"))
    agrees = F.col("typed") & F.col("least").eqNullSafe(F.col("declared")) & F.col("most").eqNullSafe(F.col("declared"))
    state = (
        F.when(F.col("positions").isNull(), "missing")
        .when(F.col("declared").isNull(), "unknown")
        .when(~agrees, "altered")
        .when(F.size("positions") > 1, "repeated")
    )
    found = declared.join(by_id, "id", "full").select(
        "id", state.alias("state"), F.coalesce("positions", F.array().cast(POSITIONS)).alias("positions")
    )
    return found.where("state IS NOT NULL")


def capture_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Declarations that the topic lost, repeats, alters or holds although they are gone."""
    messages = spread(table(spark, root, "capture_messages"))
    published = materialize(published_values(messages), run_dir(spark, "published"))
    return capture_audit(table(spark, root, "declarations"), published)
