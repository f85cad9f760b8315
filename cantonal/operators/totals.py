"""Key totals and the additive merge of totals.

Every operator takes the key and measure column names as parameters. Grouping treats null as
an ordinary key value (null equals null), and sums are exact decimal sums of the non-null
values, null only when a group has none. The sums are computed with Spark's partial (map-side)
aggregation, so one shuffle of pre-aggregated rows per key does the work however skewed the keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantonal.schema import AMOUNT_SUM


def key_totals(
    df: DataFrame,
    keys: list[str],
    measures: list[str],
    count_as: str | None = None,
) -> DataFrame:
    """Sum each measure per key; optionally count the rows of each key as ``count_as``."""
    aggs = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    aggs += [F.sum(m).alias(m) for m in measures]
    return df.groupBy(*keys).agg(*aggs)


def stack_totals(frames: list[DataFrame], keys: list[str], measures: list[str]) -> DataFrame:
    """Stack inputs by column name, keeping duplicates (no de-duplication of identical rows)."""
    cols = keys + measures
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [f.select(*cols) for f in frames],
    )


def additive_merge(
    stored: DataFrame,
    delta: DataFrame,
    keys: list[str],
    measures: list[str],
) -> DataFrame:
    """Matched keys add, new keys insert, untouched keys stay; a key stored twice becomes one row.

    Expressed as a union followed by one aggregation: associative and commutative, so merging a
    delta in any split into batches gives the same result, and a null on one side never nulls
    the sum.
    """
    merged = key_totals(stack_totals([stored, delta], keys, measures), keys, measures)
    return merged.select(*keys, *[F.col(m).cast(AMOUNT_SUM).alias(m) for m in measures])


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def matched_keys(delta: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Delta rows whose key is already stored (null equals null)."""
    stored_keys = stored.select(*keys).distinct()
    return delta.join(stored_keys, null_safe_condition(delta, stored_keys, keys), "left_semi")


def new_keys(delta: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Delta rows whose key is not stored yet (null equals null)."""
    stored_keys = stored.select(*keys).distinct()
    return delta.join(stored_keys, null_safe_condition(delta, stored_keys, keys), "left_anti")
