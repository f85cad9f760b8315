"""How quality filters interact: what each removes in every order in which they can be applied.

A document's failures form a mask, so documents are first counted by mask. Under an order of the
filters a document goes at the first filter that it fails. All orders that start with the same
filters have consecutive ranks in lexicographic order (their Lehmer codes share a prefix), so the
orders in which a mask is removed at a given step are a few intervals of ranks. Each mask adds its
count where an interval begins and takes it away where it ends; running sums over the ranks then
give what every order removes at every step. The work after counting depends on the number of
filters and parts only.

Null texts are empty. Masks must be complete: a filter is judged on every document, removed or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantonal.operators.fence import materialize
from cantonal.session import run_dir, table

#: The filters, by the letter that stands for them in an order; ``E`` is a repeated text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = r"[#$%&*|]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ["n", "good", "toxic"]


def removal_intervals(filters: str = FILTERS) -> Iterator[tuple[int, int, int, int]]:
    """``(mask, step, begin, end)``: orders of ranks ``begin`` to ``end - 1`` remove the mask at the step.

    Bit ``i`` of a mask is a failure of ``filters[i]``; ``filters`` are in ascending order.
    """
    for mask in range(1, 1 << len(filters)):
        for step in range(1, len(filters) + 1):
            span = factorial(len(filters) - step)
            for prefix in permutations(range(len(filters)), step):
                if [mask >> f & 1 for f in prefix] == [0] * (step - 1) + [1]:
                    # The Lehmer code of a prefix counts, for each place, the smaller filters still unused.
                    digits = [f - sum(g < f for g in prefix[:i]) for i, f in enumerate(prefix)]
                    begin = sum(d * factorial(len(filters) - 1 - i) for i, d in enumerate(digits))
                    yield mask, step, begin, begin + span


def failures(text: Column) -> Column:
    """Mask of the first four filters, which look at one text alone."""
    words = F.array_remove(F.split(text, "[ \\t-\\r]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    found = [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        100 * capitals.cast("bigint") > MOST_CAPITALS_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(found)), F.lit(0))


def count_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, n, good, toxic)``: documents of each language by the filters that they fail.

    Of rows with equal texts, one with the least ``doc_id`` is the first and the others are repeats.
    Documents without a label are neither good nor toxic; of several labels each counts.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        failures(text).alias("mask"),
    )
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = narrow.join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in COUNTS[1:]})
    # Copies with the same part and labels are folded before texts are compared, so no text is a hot key.
    cell = ["mask", "part", "good", "toxic"]
    cells = marked.groupBy("digest", *cell).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("least"))
    same = Window.partitionBy("digest").orderBy(F.asc_nulls_last("least"), "part", "good", "toxic")
    firsts = F.when(F.row_number().over(same) == 1, 1).otherwise(0)
    cells = cells.withColumn("firsts", firsts).groupBy(*cell).agg(F.sum("n").alias("n"), F.sum("firsts").alias("firsts"))
    repeat = 1 << FILTERS.index("E")
    split = F.array(
        F.struct(F.col("mask"), F.col("firsts").alias("count")),
        F.struct((F.col("mask") + repeat).alias("mask"), (F.col("n") - F.col("firsts")).alias("count")),
    )
    cells = cells.select("part", "good", "toxic", F.inline(split))
    return cells.groupBy("part", "mask").agg(
        F.sum("count").alias("n"),
        F.sum(F.when(F.col("good"), F.col("count")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("count")).otherwise(0)).alias("toxic"),
    )


def audit(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every order of ``filters`` does at every step, from counts by ``part`` and ``mask``.

    Returns ``part``, ``filter_order``, ``step`` and, over the documents of the part, ``kept`` (after
    the step), ``removed`` (at it), ``redundant`` (failing its filter but removed before),
    ``unique_fails`` (failing its filter alone), ``good_lost`` and ``toxic_lost`` (removed here) and
    ``shapley`` (removed by its filter over all orders).
    """
    spark = masks.sparkSession
    intervals = spark.createDataFrame(list(removal_intervals(filters)), "mask int, step int, begin int, end int")
    orders = [
        (rank, "".join(order), step, letter, 1 << filters.index(letter))
        for rank, order in enumerate(permutations(filters))
        for step, letter in enumerate(order, 1)
    ]
    orders = spark.createDataFrame(orders, "rank int, filter_order string, step int, filter string, bit int")

    ends = F.array(
        F.struct(F.col("begin").alias("rank"), *COUNTS),
        F.struct(F.col("end").alias("rank"), *[(-F.col(c)).alias(c) for c in COUNTS]),
    )
    steps = masks.join(F.broadcast(intervals), "mask").select("part", "step", F.inline(ends))
    steps = steps.groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])

    letters = F.array(*[F.struct(F.lit(x).alias("filter"), F.lit(1 << i).alias("bit")) for i, x in enumerate(filters)])
    failing = F.col("mask").bitwiseAND(F.col("bit")) != 0
    totals = masks.select("*", F.inline(letters)).groupBy("part", "filter").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(failing, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("mask") == F.col("bit"), F.col("n")).otherwise(0)).alias("unique_fails"),
    )
    rows = totals.join(F.broadcast(orders), "filter").join(steps, ["part", "step", "rank"], "left")

    along = Window.partitionBy("part", "step").orderBy("rank")
    rows = rows.withColumns({c: F.sum(F.coalesce(c, F.lit(0))).over(along) for c in COUNTS})
    gone = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    rows = rows.withColumns({"gone": gone, "shapley": F.sum("n").over(Window.partitionBy("part", "filter"))})
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.col("gone")).alias("kept"),
        F.col("n").alias("removed"),
        (F.col("failing") - F.col("n")).alias("redundant"),
        "unique_fails",
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        "shapley",
    )


def filter_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Every order of the five filters over all documents, by language."""
    masks = count_masks(table(spark, root, "documents"), table(spark, root, "labels"))
    return audit(materialize(masks, f"{run_dir(spark, 'filter-audit')}/masks"))
