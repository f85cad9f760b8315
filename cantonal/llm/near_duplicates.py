"""N-gram Jaccard join: groups and link counts of documents whose word shingles overlap.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at
least the threshold. The join runs in four steps:

1. Every document gets 96 MinHash values of its shingles. Documents with the same words are
   folded into one class, so thousands of copies cost one row from here on.
2. Classes that agree on four MinHash values in a row (one of 24 bands) are compared value by
   value. After each 16 values the posterior probability (uniform prior) that the similarity
   reaches the threshold is known from the number of agreements; below the tolerance the pair is
   dropped. Surviving pairs are reduced to spanning trees at once and never written out.
3. Connected survivors form candidate groups; inside each, all similarities are computed exactly
   from the shingle sets, as matrix products.
4. Exact links are connected into groups.

Buckets and groups of any size are cut into blocks, and each pair of blocks is one unit of work,
so no group has to fit into one task and none is capped.

Rows: texts without words (null included) have no links and are groups of their own. Texts of one
to four words have all their words as their only shingle. Rows that repeat a ``doc_id`` give one
result row; rows without one take no part. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.llm.words import chunks, mix, powers, word_hashes
from cantonal.operators.fence import materialize
from cantonal.session import run_dir, table

SHINGLE = 5
THRESHOLD = 0.8
HASHES = 96
BAND_ROWS = 4
CHECK_EVERY = 16
#: A pair is dropped when its chance to reach the threshold is below this.
TOLERANCE = 1e-5
#: Members of one block; a unit of work compares two blocks at most.
BLOCK = 1024

_SIGNATURE = "doc_id bigint, k1 bigint, k2 bigint, bands array<bigint>, signature binary"


def shingle_hashes(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of the texts in order with their offsets, and two content keys a text.

    A text of ``n`` words has ``n - size + 1`` shingles; one with fewer than ``size`` words has one.
    """
    hashes, edges = word_hashes(texts)
    counts = np.diff(edges)
    place = np.arange(len(hashes)) - np.repeat(edges[:-1], counts)
    full = np.flatnonzero(counts)
    keys = np.zeros((2, len(texts)), dtype=np.uint64)
    if not len(full):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), keys[0], keys[1]
    for k, base in enumerate((np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB))):
        weighted = mix(hashes ^ base) * powers(int(counts.max()), base)[place]
        keys[k, full] = mix(np.add.reduceat(weighted, edges[:-1][full]) + counts[full].astype(np.uint64))
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    left = np.repeat(counts, counts) - place
    for step in range(size):
        # Past the end of a text there is nothing to add, which only short texts reach.
        nxt = hashes[np.minimum(np.arange(len(hashes)) + step, len(hashes) - 1)]
        rolled = mix(rolled + np.where(left > step, nxt, np.uint64(0)))
    keep = (place == 0) | (left >= size)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return rolled[keep], kept[edges], keys[0], keys[1]


def _signatures(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).reshape(2, HASHES)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for lo, hi in chunks(texts):
                shingles, edges, k1, k2 = shingle_hashes(texts[lo:hi], size)
                full = np.flatnonzero(np.diff(edges))
                if not len(full):
                    continue
                least = np.empty((HASHES, len(full)), dtype=np.uint64)
                for k in range(HASHES):
                    hashed = (shingles ^ seeds[0, k]) * (seeds[1, k] | np.uint64(1))
                    least[k] = np.minimum.reduceat(hashed, edges[:-1][full])
                codes = (mix(least) >> np.uint64(56)).astype(np.uint8).T.copy()
                bands = np.zeros((HASHES // BAND_ROWS, len(full)), dtype=np.uint64)
                bands += np.arange(1, len(bands) + 1, dtype=np.uint64)[:, None]
                for row in range(BAND_ROWS):
                    bands = mix(bands + least[row::BAND_ROWS])
                flat = bands.T.copy().view(np.int64).ravel()
                offsets = np.arange(0, len(flat) + 1, len(bands), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(lo, hi - lo).take(pa.array(full)),
                        pa.array(k1[full].view(np.int64)),
                        pa.array(k2[full].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                        pa.array([c.tobytes() for c in codes], pa.binary()),
                    ],
                    ["doc_id", "k1", "k2", "bands", "signature"],
                )

    return run


def least_agreements(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest agreements that keep a pair.

    With a uniform prior and ``m`` agreements among ``n``, the similarity reaches ``t`` with the
    probability that a binomial count of ``n + 1`` trials at ``t`` is ``m`` at most.
    """
    out = {}
    for n in range(CHECK_EVERY, HASHES + 1, CHECK_EVERY):
        tail = 0.0
        for m in range(n + 1):
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if tail >= tolerance:
                out[n] = m
                break
    return out


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Connect ``left`` with ``right`` in ``labels``, which maps each node to the least of its component."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = labels[labels]
            if np.array_equal(further, labels):
                break
            labels[:] = further


def in_blocks(members: DataFrame, key: str, block: int = BLOCK) -> DataFrame:
    """Deal the members of each ``key`` into units of work that together hold every pair once.

    A key with up to ``block`` members is one unit. A larger one is cut into blocks by the hash of
    ``doc_id``, and every two blocks (and every block alone) are a unit. Adds ``unit`` and ``side``;
    in a unit of two blocks only rows of different sides are pairs.
    """
    sizes = members.groupBy(key).count().where("count > 1")
    blocks = F.ceil(F.col("count") / F.lit(block)).cast("int")
    cut = members.join(sizes, key).withColumn("_blocks", blocks).drop("count")
    cut = cut.withColumn("side", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.col("_blocks")).cast("int"))
    cut = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    pair = F.struct(F.least("side", "_other"), F.greatest("side", "_other"))
    return cut.withColumn("unit", F.xxhash64(key, pair)).drop("_blocks", "_other", key)


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``unit`` so that none is split between two tables."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        units = rows.column("unit").to_numpy()
        cut = int(np.searchsorted(units, units[-1]))
        if held and (cut or held[0].column("unit")[0].as_py() != units[0]):
            yield pa.concat_tables([*held, rows.slice(0, cut)])
            held = []
        elif cut:
            yield rows.slice(0, cut)
        held.append(rows.slice(cut))
    if held:
        yield pa.concat_tables(held)


def _survivors(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = least_agreements(threshold)
        for rows in whole_units(batches):
            docs, units, sides = (rows.column(c).to_numpy() for c in ("doc_id", "unit", "side"))
            codes = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
            ends = np.searchsorted(np.flatnonzero(np.diff(units)), np.arange(len(units)))
            last = np.append(np.flatnonzero(np.diff(units)), len(units) - 1)[ends]
            crossed = _crossed(sides, last)
            labels = np.arange(len(docs))
            at, step = np.arange(len(docs)), 1
            while len(at := at[at + step <= last[at]]):
                left = at[~crossed[at] | (sides[at] != sides[at + step])]
                agree = np.zeros(len(left), dtype=np.int64)
                for n, enough in least.items():
                    part = slice(n - CHECK_EVERY, n)
                    agree += (codes[left, part] == codes[left + step, part]).sum(axis=1)
                    left, agree = left[agree >= enough], agree[agree >= enough]
                join_labels(labels, left, left + step)
                step += 1
            found = np.flatnonzero(labels != np.arange(len(docs)))
            yield pa.RecordBatch.from_arrays([pa.array(docs[found]), pa.array(docs[labels[found]])], ["a", "b"])

    return run


def _crossed(sides: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a row's unit holds two blocks."""
    first = np.concatenate([[0], np.flatnonzero(np.diff(last)) + 1])
    differ = np.minimum.reduceat(sides, first) != np.maximum.reduceat(sides, first)
    return np.repeat(differ, np.diff(np.append(first, len(last))))


def connected(spark: SparkSession, edges: DataFrame, label: str) -> DataFrame:
    """``(doc_id, component)`` of every node of the edges ``(a, b)``; the component is its least node.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller
    ones, are tied to the least node it knows. Each round is written out, so a lost executor
    repeats one round only. Rounds grow with the logarithm of the longest path.
    """
    folder = run_dir(spark, label)
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before, turn = materialize(ordered.distinct(), f"{folder}/0"), None, 0
    while True:
        mark = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return stars.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct()
            )
        before, turn = mark, turn + 1
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        tied = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        stars = materialize(tied, f"{folder}/{turn}")


def _shingle_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            want = batch.column("k1").to_numpy()
            for lo, hi in chunks(texts):
                shingles, edges, k1, _ = shingle_hashes(texts[lo:hi], size)
                same = np.flatnonzero(k1.view(np.int64) == want[lo:hi])
                sets = [np.unique(shingles[edges[i] : edges[i + 1]]).tobytes() for i in same]
                part = batch.slice(lo, hi - lo).take(pa.array(same))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "component", "copies")), pa.array(sets, pa.binary())],
                    ["doc_id", "component", "copies", "shingles"],
                )

    return run


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two of the sorted sets share, from products of their incidence matrix."""
    sizes = [len(s) for s in sets]
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = seen > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(shared.sum()), columns):
        lo, hi = np.searchsorted(column, [start, start + columns])
        part = np.zeros((len(sets), columns), dtype=np.float32)
        part[row[lo:hi], column[lo:hi] - start] = 1
        out += part @ part.T
    return out


def _exact_links(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_units(batches):
            docs, units, sides, copies = (rows.column(c).to_numpy() for c in ("doc_id", "unit", "side", "copies"))
            starts = np.concatenate([[0], np.flatnonzero(np.diff(units)) + 1, [len(units)]])
            links, least = np.zeros(len(docs), dtype=np.int64), docs.copy()
            for lo, hi in zip(starts[:-1], starts[1:], strict=True):
                sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").slice(lo, hi - lo).to_pylist()]
                common, size = shared_counts(sets), np.array([len(s) for s in sets])
                near = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-9
                side = sides[lo:hi]
                near &= (side[:, None] != side[None, :]) if side.min() != side.max() else ~np.eye(hi - lo, dtype=bool)
                links[lo:hi] = near @ copies[lo:hi]
                labels = np.arange(hi - lo)
                join_labels(labels, *np.nonzero(near))
                smallest = np.full(hi - lo, np.iinfo(np.int64).max)
                np.minimum.at(smallest, labels, docs[lo:hi])
                least[lo:hi] = smallest[labels]
            yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(links), pa.array(least)], ["doc_id", "links", "near"])

    return run


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE) -> DataFrame:
    """One row per document of ``docs (doc_id, text)``: its group and its number of links.

    Returns ``doc_id``, ``class_id`` (the least ``doc_id`` of the group it is linked into, directly
    or through others) and ``n_links`` (how many other documents reach the threshold with it).
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = materialize(texts.mapInArrow(_signatures(size), _SIGNATURE), f"{folder}/signatures")
    keyed = signed.groupBy("doc_id").agg(F.min(F.struct("k1", "k2")).alias("k")).select("doc_id", "k.k1", "k.k2")
    classes = keyed.groupBy("k1", "k2").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes, f"{folder}/classes")

    heads = classes.select(F.col("rep").alias("doc_id"), "k1", "k2")
    heads = signed.join(heads, ["doc_id", "k1", "k2"]).dropDuplicates(["doc_id"])
    heads = materialize(heads.select("doc_id", "bands", "signature"), f"{folder}/heads")
    banded = heads.select("doc_id", F.explode("bands").alias("bucket"))
    dealt = in_blocks(banded, "bucket").join(heads.select("doc_id", "signature"), "doc_id")
    dealt = dealt.repartition("unit").sortWithinPartitions("unit")
    pairs = dealt.mapInArrow(_survivors(threshold), "a bigint, b bigint")
    groups = connected(spark, pairs, "near-candidates")

    members = groups.join(classes.select(F.col("rep").alias("doc_id"), "k1", "copies"), "doc_id")
    sets = texts.join(members, "doc_id").mapInArrow(
        _shingle_sets(size), "doc_id bigint, component bigint, copies bigint, shingles binary"
    )
    sets = materialize(sets.dropDuplicates(["doc_id"]), f"{folder}/sets")
    dealt = in_blocks(sets, "component").repartition("unit").sortWithinPartitions("unit")
    found = dealt.mapInArrow(_exact_links(threshold), "doc_id bigint, links bigint, near bigint")
    found = materialize(found, f"{folder}/links")
    linked = connected(spark, found.select(F.col("doc_id").alias("a"), F.col("near").alias("b")), "near-groups")
    counts = found.groupBy("doc_id").agg(F.sum("links").alias("links"))

    heads = classes.join(linked.withColumnRenamed("doc_id", "rep"), "rep", "left")
    heads = heads.join(counts.withColumnRenamed("doc_id", "rep"), "rep", "left")
    heads = heads.select(
        "k1",
        "k2",
        F.coalesce("component", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    worded = keyed.join(heads, ["k1", "k2"]).select("doc_id", "class_id", "n_links")
    empty = texts.select("doc_id").distinct().join(worded.select("doc_id"), "doc_id", "left_anti")
    return worded.unionByName(empty.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links")))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, root, "documents"))
