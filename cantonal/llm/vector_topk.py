"""Exact top-k vector search by a three-phase uniform threshold.

A score (an integer inner product) is the sum of partial scores, one per band of dimensions. Each
band is a list of its own, and the search reads no more of the lists than it has to:

1. Every block of candidates gives, per query, the ``k`` best entries of each band's list, with
   their whole scores. The ``k``-th best score seen is a cutoff that no true result is below.
2. The cutoff goes back to the blocks. An entry whose score reaches it has a partial score of at
   least ``cutoff / bands`` in some band, so only such entries are collected.
3. Their scores are resolved exactly, and the ``k`` best are kept; ties go to the smaller id.

Queries and candidates are packed into blocks, and every pair of blocks is a unit of work with a
few megabytes, so neither side is broadcast and no task sees all candidates.

Rows: vectors that are null or hold a null or non-finite component, or without an id, take no part. Only vectors of
the same length are compared. Of rows that repeat a ``vec_id``, the one with the greatest vector
counts. Scores are exact within 64 bits; larger ones wrap around. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantonal.operators.fence import materialize
from cantonal.session import run_dir, table

SCALE = 1024
TOP = 10
BANDS = 2
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 512

_BLOCKS = "dims int, block int, ids binary, vectors binary"
_FOUND = "dims int, query_block int, query_id bigint, vec_id bigint, score bigint"
#: Stands for "no cutoff yet"; far below any score, and safe to divide.
NO_CUTOFF = -(2**62)


def quantized(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``, one row per usable ``vec_id``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select("vec_id", whole.alias("vector")).groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    ids = rows["vec_id"].to_numpy(np.int64)
    order = np.argsort(ids)
    vectors = np.array(rows["vector"].tolist(), dtype=np.int64).reshape(len(ids), -1)[order]
    head = rows.iloc[0]
    return pd.DataFrame(
        {"dims": [head["dims"]], "block": [head["block"]], "ids": [ids[order].tobytes()], "vectors": [vectors.tobytes()]}
    )


def in_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack vectors of equal length into blocks of about ``size`` rows, by the hash of their id."""
    dealt = vectors.withColumn("dims", F.size("vector"))
    counts = dealt.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int").alias("blocks"))
    dealt = dealt.join(counts, "dims").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    return dealt.drop("blocks").groupBy("dims", "block").applyInPandas(_pack, _BLOCKS)


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products of the rows of both; by floating-point numbers where they hold every sum."""
    if not left.shape[1]:
        return np.zeros((len(left), len(right)), dtype=np.int64)
    most = float(np.abs(left.astype(np.float64)).max()) * float(np.abs(right.astype(np.float64)).max()) * left.shape[1]
    if most < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def _each_pair(
    find: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``find`` on the blocks of each row: query ids and vectors, candidate ids and vectors, cutoffs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, queries = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["dims"])
                asked = np.frombuffer(row["query_vectors"], np.int64).reshape(len(queries), row["dims"])
                known = {c["query_id"]: c["cutoff"] for c in row.get("cutoffs") or ()}
                cutoffs = np.array([known.get(q, NO_CUTOFF) for q in queries.tolist()], dtype=np.int64)
                at, entry, scores = find(queries, asked, ids, vectors, cutoffs)
                place = [np.full(len(at), row[c], dtype=np.int32) for c in ("dims", "query_block")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (*place, queries[at], ids[entry], scores)],
                    ["dims", "query_block", "query_id", "vec_id", "score"],
                )

    return run


def _bands(dims: int, bands: int) -> list[slice]:
    edges = np.linspace(0, dims, min(bands, max(dims, 1)) + 1).astype(int)
    return [slice(lo, hi) for lo, hi in zip(edges[:-1], edges[1:], strict=True)]


def _local_lists(k: int, bands: int):
    """Phase 1: the ``k`` best entries of each band's list in a block, with their whole scores."""

    def find(queries, asked, ids, vectors, cutoffs):
        at, entry = [], []
        for band in _bands(vectors.shape[1], bands):
            partial = product(asked[:, band], vectors[:, band])
            partial[queries[:, None] == ids[None, :]] = np.iinfo(np.int64).min
            worse = max(len(ids) - k, 0)
            best = np.argpartition(partial, worse, axis=1)[:, worse:]
            at.append(np.repeat(np.arange(len(queries)), best.shape[1]))
            entry.append(best.ravel())
        both = np.unique(np.stack([np.concatenate(at), np.concatenate(entry)]), axis=1)
        at, entry = both[:, queries[both[0]] != ids[both[1]]]
        return at, entry, np.einsum("ij,ij->i", asked[at], vectors[entry])

    return find


def _sufficient(k: int, bands: int):
    """Phases 2 and 3: entries that reach their share of the cutoff in a band, then their exact scores."""

    def find(queries, asked, ids, vectors, cutoffs):
        parts = _bands(vectors.shape[1], bands)
        share = -((-cutoffs) // len(parts))
        enough = np.zeros((len(queries), len(ids)), dtype=bool)
        for band in parts:
            enough |= product(asked[:, band], vectors[:, band]) >= share[:, None]
        enough &= queries[:, None] != ids[None, :]
        at, entry = np.nonzero(enough)
        # In slices, as without a cutoff (fewer than k candidates) or with equal vectors many entries remain.
        scores = np.empty(len(at), dtype=np.int64)
        for lo in range(0, len(at), 1 << 16):
            part = slice(lo, lo + (1 << 16))
            scores[part] = np.einsum("ij,ij->i", asked[at[part]], vectors[entry[part]])
        left = scores >= cutoffs[at]
        at, entry, scores = at[left], entry[left], scores[left]
        order = np.lexsort((ids[entry], -scores, at))
        at, entry, scores = at[order], entry[order], scores[order]
        first = np.searchsorted(at, at)
        top = np.arange(len(at)) - first < k
        return at[top], entry[top], scores[top]

    return find


def top_k(queries: DataFrame, candidates: DataFrame, k: int = TOP, bands: int = BANDS) -> DataFrame:
    """The ``k`` candidates with the highest scores for each query, without the query's own id.

    Both inputs are ``(vec_id, vector)`` with whole-number components. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; all candidates where there are fewer than ``k``.
    """
    spark = candidates.sparkSession
    folder = run_dir(spark, "vector-search")
    stored = materialize(in_blocks(candidates, CANDIDATE_BLOCK), f"{folder}/candidates")
    asked = materialize(in_blocks(queries, QUERY_BLOCK), f"{folder}/queries")
    asked = asked.select(
        "dims", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")
    )
    pairs = _pairs(stored, asked)
    seen = pairs.mapInArrow(_each_pair(_local_lists(k, bands)), _FOUND)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    cutoffs = seen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).where(F.col("rank") == k)
    cutoffs = cutoffs.groupBy("dims", "query_block").agg(
        F.collect_list(F.struct("query_id", F.col("score").alias("cutoff"))).alias("cutoffs")
    )
    limited = _pairs(stored, asked.join(cutoffs, ["dims", "query_block"], "left"))
    found = limited.mapInArrow(_each_pair(_sufficient(k, bands)), _FOUND)
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _pairs(stored: DataFrame, asked: DataFrame) -> DataFrame:
    """Every block of candidates beside every block of queries of the same length, one row per pair."""
    left = stored.join(asked.groupBy("dims").agg(F.max("query_block").alias("_last")), "dims")
    left = left.withColumn("query_block", F.explode(F.sequence(F.lit(0), "_last"))).drop("_last")
    right = asked.join(stored.groupBy("dims").agg(F.max("block").alias("_last")), "dims")
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), "_last"))).drop("_last")
    return left.join(right, ["dims", "block", "query_block"])


def vector_topk_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by inner product."""
    vectors = materialize(quantized(table(spark, root, "embeddings")), f"{run_dir(spark, 'quantized')}/vectors")
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
