"""Ranked lexical search: the best documents for each of a set of texts.

Words are taken one after the other, the rarest first, and add their share to an accumulator per
document. Once the most that the remaining words can add is less than the ``k``-th best score so
far, no document without an accumulator can still get in: no more are created, and the remaining
words only complete those that exist. What remains is bounded by the greatest share of each word
in the segment at hand, and the ``k``-th score is carried from segment to segment within a task, so
most segments create accumulators for the rarest words alone.

A document's score sums, over the distinct words of the item that it holds,
``w * ((1000000000 * tf) div (1000 * tf + 20 * m))``. ``w`` falls with the number of documents that
hold the word, ``tf`` counts it in the document, and ``m`` is 100 for a document of average length
(see ``LENGTH_SHARE``). Apart from the logarithm in ``w`` all is whole-number arithmetic, so scores
don't depend on the order of addition or the layout of the data.

Words are those of ``cantonal.llm.words``. Item rows that share an id (null is one) are one item.
Items without known words, and documents without words or id, are in no result. Documents that
repeat an id are ranked each on its own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from cantonal.llm.word_index import Segment, by_segment, document_of, item_terms, whole_segments, write_index
from cantonal.operators.fence import materialize
from cantonal.session import run_dir, table

TOP = 50
#: How much of a document's length norm follows its length, in percent.
LENGTH_SHARE = 50
#: Words of items that are sent to the tasks at once; an item is never split.
SLICE_TERMS = 500_000
#: Parts in which the lists of an item are first reduced.
PARTS = 64


class Query:
    """The words of one item, rarest first, with their weights."""

    def __init__(self, terms: list[int], weights: list[int]) -> None:
        self.terms = np.array(terms, dtype=np.int64)
        self.weights = np.array(weights, dtype=np.int64)
        self.scores = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.int64)


class Lists:
    """For each word of a segment, the documents that hold it and what it gives them before weighting."""

    def __init__(self, segment: Segment, n_docs: int, n_words: int) -> None:
        self.n_docs = len(segment.first)
        owners = document_of(segment.first, segment.places)
        new = np.diff(owners, prepend=-1) != 0
        new[segment.offsets[:-1]] = True
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(owners)))
        self.docs = owners[starts]
        norms = 100 - LENGTH_SHARE + (LENGTH_SHARE * segment.sizes * n_docs) // n_words
        self.gains = (1_000_000_000 * counts) // (1000 * counts + 20 * norms[self.docs])
        self.offsets = np.searchsorted(starts, segment.offsets)
        self.most = np.maximum.reduceat(self.gains, self.offsets[:-1])


def accumulate(query: Query, at: np.ndarray, lists: Lists, k: int) -> np.ndarray:
    """Scores of a segment's documents; those that can't be among the ``k`` best may be too low.

    ``at`` says which list of the segment each word of the query has.
    """
    known = np.flatnonzero(at >= 0)
    at, weights = at[known], query.weights[known]
    rest = np.append(np.cumsum((weights * lists.most[at])[::-1])[::-1], 0)
    least = query.scores[k - 1] if len(query.scores) >= k else 0
    scores = np.zeros(lists.n_docs, dtype=np.int64)
    creating = rest[0] >= least
    for turn, (term, weight) in enumerate(zip(at.tolist(), weights.tolist(), strict=True)):
        run = slice(lists.offsets[term], lists.offsets[term + 1])
        docs, gains = lists.docs[run], weight * lists.gains[run]
        if not creating:
            alive = scores[docs] > 0
            docs, gains = docs[alive], gains[alive]
        scores[docs] += gains
        left = rest[turn + 1]
        if creating and left < max(least, scores.max()):
            kth = np.partition(scores, -k)[-k] if len(scores) >= k else 0
            creating = left >= max(least, kth)
    return scores


def _search(
    ids: pa.Array, terms: list[list[int]], weights: list[list[int]], n_docs: int, n_words: int, k: int
) -> Callable[[Iterator[Segment]], Iterator[pa.RecordBatch]]:
    def run(segments: Iterator[Segment]) -> Iterator[pa.RecordBatch]:
        queries = [Query(t, w) for t, w in zip(terms, weights, strict=True)]
        ends = np.cumsum([len(q.terms) for q in queries])
        wanted = np.concatenate([q.terms for q in queries])
        for segment in segments:
            if not len(segment.terms):
                continue
            lists, docs = Lists(segment, n_docs, n_words), segment.docs.combine_chunks().field("doc_id").to_numpy()
            for query, at in zip(queries, np.split(segment.find(wanted), ends[:-1]), strict=True):
                scores = accumulate(query, at, lists, k)
                least = query.scores[k - 1] if len(query.scores) >= k else 1
                found = np.flatnonzero(scores >= least)
                if len(found):
                    scores = np.concatenate([query.scores, scores[found]])
                    docs_found = np.concatenate([query.ids, docs[found]])
                    best = np.lexsort((docs_found, -scores))[:k]
                    query.scores, query.ids = scores[best], docs_found[best]
        owner = np.repeat(np.arange(len(queries)), [len(q.ids) for q in queries])
        yield pa.RecordBatch.from_arrays(
            [
                ids.take(pa.array(owner)),
                pa.array(np.concatenate([q.ids for q in queries])),
                pa.array(np.concatenate([q.scores for q in queries])),
            ],
            ["item_id", "doc_id", "score"],
        )

    return run


def weighted_terms(index: DataFrame, items: DataFrame, n_docs: int) -> DataFrame:
    """One row per item: its words that occur in the index, rarest first, and their weights."""
    terms = item_terms(items)
    held = index.where("term IS NOT NULL").join(terms.select("term").distinct(), "term", "left_semi")
    held = held.groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    rows = terms.join(held, "term").groupBy("item_id")
    rows = rows.agg(F.array_sort(F.collect_list(F.struct("df", "term", weight.alias("w")))).alias("words"))
    return rows.select("item_id", F.col("words.term").alias("terms"), F.col("words.w").alias("weights"))


def index_documents(docs: DataFrame, path: str) -> DataFrame:
    """An index at ``path`` of the ``docs (doc_id, text)`` that have an id, for ``rank_documents``."""
    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return write_index(known, path)


def rank_documents(index: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best documents of ``index`` for each of ``items (item_id, text)``.

    ``index`` comes from ``index_documents``. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score`` (above 0); equal scores go by ascending ``doc_id``.
    """
    spark = index.sparkSession
    sizes = index.where("term IS NULL AND n > 0")
    n_docs, n_words = sizes.agg(F.count(F.lit(1)), F.sum(F.col("n").cast("bigint"))).first()
    schema = StructType([items.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())])
    queries = materialize(weighted_terms(index, items, n_docs), f"{run_dir(spark, 'ranked-search')}/queries")
    slices = (queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // SLICE_TERMS + 1
    found = spark.createDataFrame([], schema)
    for turn in range(slices):
        part = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == turn)
        rows = part.collect()
        if not rows:
            continue
        ids = pa.array([r[0] for r in rows], to_arrow_type(schema["item_id"].dataType))
        lists = index.join(part.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi")
        search = _search(ids, [r[1] for r in rows], [r[2] for r in rows], n_docs, n_words, k)
        found = found.unionByName(whole_segments(lists, index).mapInArrow(by_segment(search), schema))
    best = [F.col("score").desc(), F.col("doc_id")]
    first = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*best)
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best)))
    return found.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    index = index_documents(table(spark, root, "documents"), f"{run_dir(spark, 'word-index')}/documents")
    return rank_documents(index, table(spark, root, "benchmark"))
