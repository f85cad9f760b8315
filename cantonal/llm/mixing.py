"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are laid end to end in a hash-shuffled order and cut into blocks of equally
many words. A schedule of slots says which source gives the next block: slot ``i`` takes the
golden-ratio point ``frac(i * phi)`` and the source whose share of the cumulative targets holds it,
so every stretch of the mix follows the weights. The slots of a source are ranked, and its ``r``-th
slot takes its ``r``-th block; a source whose target exceeds its size starts over.

Targets: the mix holds ``share`` times all words, divided by weight. A source gives ``most_repeats``
times its own words at most; what it can't give is divided among the others by weight.

Rows: a null text has no words. Null is a source of its own, the last one. Rows that repeat a
``doc_id`` are mixed as documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantonal.operators.fence import materialize
from cantonal.session import run_dir, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
BLOCK_WORDS = 1024
GOLDEN = 0.6180339887498949
#: Slots or documents that are numbered within one task; offsets between them are summed up first.
CHUNK = 1 << 13


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Add ``number`` (by code point, null last), ``weight`` and ``target`` to ``(source, source_size)``.

    A source is held at its limit if, at the level per weight that fills it, the mix isn't full yet.
    Sources ordered by that level need running sums only. There is one row per source.
    """
    listed = F.array(*[F.lit(float(w)) for w in weights])
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("number", F.row_number().over(in_order) - 1)
    rows = rows.withColumn("weight", listed[F.pmod("number", F.lit(len(weights)))])
    rows = rows.withColumn("_limit", F.col("source_size") * F.lit(float(most_repeats)))
    everything = Window.partitionBy()
    by_level = Window.orderBy("_level", "number")
    rows = rows.withColumn("_level", F.col("_limit") / F.col("weight"))
    rows = rows.withColumn("_mix", F.sum("source_size").over(everything) * F.lit(float(share)))
    rows = rows.withColumn("_filled", F.sum("_limit").over(by_level) - F.col("_limit"))
    rows = rows.withColumn(
        "_open", F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")
    )
    rows = rows.withColumn("_even", (F.col("_mix") - F.col("_filled")) / F.col("_open"))
    # The first source that isn't filled sets the level of all that follow.
    level = F.min(F.when(F.col("_level") > F.col("_even"), F.struct("_level", "number", "_even"))).over(everything)
    rows = rows.withColumn("_shared", level["_even"])
    target = F.least("_limit", F.coalesce(F.col("_shared") * F.col("weight"), F.col("_limit")))
    return rows.select("source", "source_size", "number", "weight", target.alias("target"))


def laid_out(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``start``: the words of the same source before each document, in hash-shuffled order.

    The hash range is cut into buckets; a bucket's words are summed first, so that a task orders
    one bucket of one source only, however large the source.
    """
    buckets = F.greatest(F.lit(1), F.ceil(F.col("source_docs") / F.lit(CHUNK)))
    place = F.xxhash64("doc_id", F.lit(seed))
    placed = docs.withColumn("_place", place).withColumn("_bucket", F.pmod(F.shiftright("_place", 20), buckets))
    sums = placed.groupBy("number", "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("number").orderBy("_bucket")
    offsets = sums.select("number", "_bucket", (F.sum("_sum").over(earlier) - F.col("_sum")).alias("_offset"))
    within = Window.partitionBy("number", "_bucket").orderBy("_place", "doc_id", "size")
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("_before", F.sum("size").over(within) - F.col("size"))
    out = placed.join(offsets, ["number", "_bucket"])
    return out.withColumn("start", F.col("_offset") + F.col("_before")).drop("_place", "_bucket", "_offset", "_before")


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``(slot, number, rank)``: the source of every slot, and how many slots that source had before.

    ``targets`` has one row per source. Golden-ratio points give each source its share up to a few
    slots; what is left over or missing at the end is dropped or added there.
    """
    spark = targets.sparkSession
    folder = run_dir(spark, "mix-schedule")
    ends = Window.orderBy("number")
    total = F.sum("target").over(Window.partitionBy())
    shares = targets.where("target >= 0.5").select(
        "number",
        F.ceil(F.round("target") / F.lit(block_words)).alias("quota"),
        (F.coalesce(F.sum("target").over(ends.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / total).alias("low"),
        F.when(F.lead("number").over(ends).isNull(), F.lit(1.0)).otherwise(F.sum("target").over(ends) / total).alias("high"),
    )
    shares = materialize(shares, f"{folder}/shares")
    slots, sources = shares.agg(F.coalesce(F.sum("quota"), F.lit(0)), F.count(F.lit(1))).first()
    cells = max(1024, 4 * sources)
    point = F.pmod(F.col("id").cast("double") * F.lit(GOLDEN), F.lit(1.0))
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    spans = shares.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.least("high", F.lit(1 - 1e-12)) * cells)))
    )
    held = points.join(spans, "cell").where("point >= low AND point < high").select("slot", "number", "quota")
    # Read three times below; written, the join of points with sources runs once and stays small.
    held = materialize(held.withColumn("chunk", F.floor(F.col("slot") / CHUNK)), f"{folder}/held")
    counts = held.groupBy("number", "chunk").count()
    earlier = Window.partitionBy("number").orderBy("chunk")
    counts = counts.select("number", "chunk", (F.sum("count").over(earlier) - F.col("count")).alias("before"))
    within = Window.partitionBy("number", "chunk").orderBy("slot")
    ranked = held.withColumn("_rank", F.row_number().over(within) - 1).join(counts, ["number", "chunk"])
    ranked = ranked.select("slot", "number", (F.col("before") + F.col("_rank")).alias("rank"), "quota")
    had = held.groupBy("number").count()
    missing = shares.join(had, "number", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    missing = missing.where("count < quota").withColumn("_after", F.sum(F.col("quota") - F.col("count")).over(ends))
    missing = missing.withColumn("rank", F.explode(F.sequence("count", F.col("quota") - 1)))
    last = (F.lit(slots) + F.col("_after") - F.col("quota") + F.col("rank")).alias("slot")
    slots = ranked.where("rank < quota").drop("quota").unionByName(missing.select(last, "number", "rank"))
    return materialize(slots, f"{folder}/slots")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_repeats: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """The mix of ``docs (doc_id, text, source)`` as pieces of documents, in slots.

    One row per piece: ``slot`` (its place in the mix; null if nothing of a document is taken),
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``start`` (the document's place
    in its source), ``first_word`` and ``n_words`` (the part of the document that the slot takes).
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "source-mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = materialize(docs.select("doc_id", "source", size.alias("size")), f"{folder}/sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    targets = source_targets(sizes.drop("source_docs"), weights, share, most_repeats)
    targets = targets.join(sizes.select(F.col("source").alias("_s"), "source_docs"), F.col("source").eqNullSafe(F.col("_s")))
    targets = materialize(targets.drop("_s"), f"{folder}/targets")

    known = targets.withColumnRenamed("source", "_s")
    placed = laid_out(sized.join(known, F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), seed)
    # A source is read as a stream that starts over at its end; the mix takes its first `target` words.
    end = F.round("target").cast("bigint")
    rounds = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1))
    taken = placed.withColumn("_round", F.explode(F.when(F.col("size") > 0, rounds).otherwise(F.array(F.lit(0)))))
    taken = taken.withColumn("_from", F.col("start") + F.col("_round") * F.col("source_size"))
    taken = taken.withColumn("_to", F.least(F.col("_from") + F.col("size"), end))
    ranks = F.sequence(F.floor(F.col("_from") / block_words), F.floor((F.col("_to") - 1) / block_words))
    pieces = taken.withColumn("rank", F.explode_outer(F.when(F.col("_to") > F.col("_from"), ranks)))
    pieces = pieces.withColumn("_low", F.greatest("_from", F.col("rank") * block_words))
    pieces = pieces.withColumn("_high", F.least("_to", (F.col("rank") + 1) * block_words))
    slots = schedule(targets, block_words)
    mixed = pieces.join(slots, ["number", "rank"], "left")
    return mixed.select(
        "slot",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "start",
        F.when(F.col("slot").isNotNull(), F.col("_low") - F.col("_from")).alias("first_word"),
        F.when(F.col("slot").isNotNull(), F.col("_high") - F.col("_low")).otherwise(F.lit(0)).alias("n_words"),
    )


def taken_words(mixed: DataFrame) -> DataFrame:
    """One row per document: how many of its words the mix takes, repeats counted."""
    # Documents with words have places of their own in their source, which tells repeated rows apart;
    # one without words has a single row here, so any number of its own does.
    apart = F.when(F.col("size") == 0, F.monotonically_increasing_id())
    rows = mixed.withColumn("_apart", apart).groupBy("doc_id", "source", "start", "size", "source_size", "target", "_apart")
    out = rows.agg(F.sum("n_words").cast("bigint").alias("taken"), F.min("slot").alias("first_slot"))
    return out.select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of one and a half corpora takes."""
    return taken_words(mix_sources(table(spark, root, "documents")))
