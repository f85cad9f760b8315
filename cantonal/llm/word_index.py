"""A stored positional inverted index of the words of documents.

Documents are indexed in segments of bounded length, so every list of places is bounded too. The
index is one Parquet table, written once and searched as often as wanted:

* a row per document of a segment: ``first`` (the place of its first word), ``n`` (its words) and
  ``doc`` (the columns to keep), with a null ``term``;
* a row per word of a segment: ``term`` (its 64-bit hash), ``n`` (documents that hold it) and
  ``places`` (its places in ascending order, as 32-bit integers).

A search joins the rows of its own words with their segments, so lists of other words are never
read back. Null texts have no words. A text of any length is one document of one segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from cantonal.llm.words import chunks, word_hashes
from cantonal.operators.fence import materialize

#: Characters of text in one segment; a longer text is a segment of its own.
SEGMENT_CHARS = 2_000_000


def document_of(first: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which document each place lies in, for documents in order of their first word, empty ones first."""
    return np.searchsorted(first, places, "right") - 1


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for lo, hi in chunks(texts, SEGMENT_CHARS):
            hashes, edges = word_hashes(texts[lo:hi])
            order = np.argsort(hashes, kind="stable").astype(np.int32)
            ranked = hashes[order]
            new_term = np.diff(ranked, prepend=~ranked[:1]) != 0
            starts = np.flatnonzero(new_term)
            docs = document_of(edges[:-1], order)
            new_doc = new_term | (np.diff(docs, prepend=-1) != 0)
            holders = np.add.reduceat(new_doc.astype(np.int32), starts) if len(starts) else starts.astype(np.int32)
            offsets = (np.append(starts, len(order)) * 4).astype(np.int32)
            lists = pa.Array.from_buffers(
                pa.binary(), len(starts), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(order.tobytes())]
            )
            kept = batch.column(1).slice(lo, hi - lo)
            n_docs, n_terms = hi - lo, len(starts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n_docs + n_terms, segment)),
                    pa.concat_arrays([pa.nulls(n_docs, pa.int64()), pa.array(ranked[starts].view(np.int64))]),
                    pa.concat_arrays([pa.array(edges[:-1].astype(np.int32)), pa.nulls(n_terms, pa.int32())]),
                    pa.array(np.concatenate([np.diff(edges), holders]).astype(np.int32)),
                    pa.concat_arrays([pa.nulls(n_docs, pa.binary()), lists]),
                    pa.concat_arrays([kept, pa.nulls(n_terms, kept.type)]),
                ],
                ["segment", "term", "first", "n", "places", "doc"],
            )
            segment += 1


def write_index(docs: DataFrame, path: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Index the texts of ``docs`` into a new table at ``path`` and return it."""
    rows = docs.select("text", F.struct(*keep).alias("doc"))
    schema = StructType(
        [
            StructField("segment", LongType()),
            StructField("term", LongType()),
            StructField("first", IntegerType()),
            StructField("n", IntegerType()),
            StructField("places", BinaryType()),
            StructField("doc", rows.schema["doc"].dataType),
        ]
    )
    return materialize(rows.mapInArrow(_index, schema), path)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for lo, hi in chunks(texts):
            hashes, edges = word_hashes(texts[lo:hi])
            owner = np.repeat(np.arange(hi - lo), np.diff(edges))
            ids = batch.column(0).slice(lo, hi - lo).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([ids, pa.array(hashes.view(np.int64))], ["item_id", "term"])


def item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term)`` of every word of ``items (item_id, text)``, once per item."""
    schema = StructType([items.schema["item_id"], StructField("term", LongType())])
    return items.select("item_id", "text").mapInArrow(_terms, schema).distinct()


def whole_segments(lists: DataFrame, index: DataFrame) -> DataFrame:
    """Bring the rows of ``lists`` and the documents of ``index`` together, segment by segment."""
    docs = index.where("term IS NULL")
    rows = docs.unionByName(lists.select(docs.columns))
    return rows.repartition("segment").sortWithinPartitions("segment", F.asc_nulls_first("term"), "first", "n")


class Segment:
    """The documents of one segment and the places of some of its words."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.combine_chunks()
        self.number = rows.column("segment")[0].as_py()
        n_docs = rows.column("term").null_count
        docs, lists = rows.slice(0, n_docs), rows.slice(n_docs)
        self.docs = docs.column("doc")
        self.first = docs.column("first").to_numpy()
        self.sizes = docs.column("n").to_numpy().astype(np.int64)
        self.terms = lists.column("term").to_numpy()
        parts = lists.column("places").to_pylist()
        self.offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in parts])]).astype(np.int64)
        self.places = np.frombuffer(b"".join(parts), dtype=np.int32)

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Which of the segment's words each of ``terms`` is, or -1."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)


def by_segment(
    search: Callable[[Iterator[Segment]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over the rows of ``whole_segments`` that gives ``search`` one segment after the other."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            number = batch.column("segment").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                if lo == hi:
                    continue
                if held and held[0].column("segment")[0].as_py() != number[lo]:
                    yield Segment(pa.Table.from_batches(held))
                    held = []
                held.append(batch.slice(lo, hi - lo))
        if held:
            yield Segment(pa.Table.from_batches(held))

    return lambda batches: search(segments(batches))
