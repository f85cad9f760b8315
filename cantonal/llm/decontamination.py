"""Find benchmark passages in training documents with a stored positional inverted index.

The index (``cantonal.llm.word_index``) is written once and serves any number of benchmarks. Every ten
words in a row of a benchmark item are a phrase. A phrase is looked up from its rarest word: that word's
places, shifted by its offset in the phrase, are intersected with the shifted lists of the others in
order of rarity, until only the places of the whole phrase are left. With ``slop``, a word may also
stand that many places off, which finds near matches.

Only the lists of benchmark words are read, segment by segment. Equal phrases are looked up once,
and phrases are taken in portions of a bounded number of places, so neither repetitive texts nor a
long benchmark need more memory.

Words are runs of digits, letters (A-Z taken as a-z) and characters beyond ASCII, compared by
64-bit hashes. Items shorter than a phrase are one phrase. Items without words or without an id match
nothing. Null and empty texts have no words. Repeated rows each give a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.llm.word_index import Segment, by_segment, document_of, whole_segments, write_index
from cantonal.llm.words import chunks, word_hashes
from cantonal.operators.fence import materialize
from cantonal.session import run_dir, table

WINDOW = 10
SLOP = 2
#: Phrases sent to the tasks at once, and places that a task compares at once.
SLICE_PHRASES, PORTION = 200_000, 2_000_000

_HITS = "segment bigint, first int, begin bigint, end bigint, phrase bigint, near boolean"


def _phrases(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for lo, hi in chunks(texts):
                hashes, edges = word_hashes(texts[lo:hi])
                sizes = np.diff(edges)
                lengths = np.minimum(sizes, window)
                counts = np.where(sizes > 0, sizes - lengths + 1, 0)
                owner = np.repeat(np.arange(hi - lo), counts)
                start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + edges[:-1][owner]
                ends = np.cumsum(lengths[owner])
                places = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths[owner], lengths[owner])
                terms = hashes[places + np.repeat(start, lengths[owner])].view(np.int64)
                lists = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), terms)
                yield pa.RecordBatch.from_arrays([ids.slice(lo, hi - lo).take(pa.array(owner)), lists], ["item_id", "terms"])

    return run


def phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item_id, terms, phrase)``: the phrases of ``items (item_id, text)``, each with a key of its own."""
    known = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    found = known.mapInArrow(_phrases(window), "item_id string, terms array<bigint>").distinct()
    return found.withColumn("phrase", F.xxhash64("terms"))


class Places:
    """The places of a segment's words, as one sorted list of (word, place)."""

    def __init__(self, segment: Segment) -> None:
        self.segment = segment
        self.counts = np.diff(segment.offsets)
        self.stride = int(segment.first[-1] + segment.sizes[-1]) + 1
        self.keys = np.repeat(np.arange(len(self.counts)), self.counts) * self.stride + segment.places

    def has(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        wanted = words * self.stride + places
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.keys[at] == wanted

    def find(self, terms: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrases ``terms``, one a row, begin, and which phrase that is."""
        words = self.segment.find(terms.ravel()).reshape(terms.shape)
        which = np.flatnonzero(words.min(axis=1) >= 0)
        words = words[which]
        order = np.argsort(self.counts[words], axis=1, kind="stable")
        portion = np.cumsum(self.counts[words[np.arange(len(which)), order[:, 0]]]) // PORTION
        starts, found = [np.empty(0, np.int64)], [which[:0]]
        for rows in np.split(np.arange(len(which)), np.flatnonzero(np.diff(portion)) + 1):
            start, row = self._intersect(words[rows], order[rows], slop)
            starts.append(start)
            found.append(which[rows][row])
        return np.concatenate(starts), np.concatenate(found)

    def _intersect(self, words: np.ndarray, order: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        length, first = words.shape[1], self.segment.first
        lead = words[np.arange(len(words)), order[:, 0]]
        sizes = self.counts[lead]
        row = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.segment.offsets[lead][row]
        start = self.segment.places[place] - order[row, 0]
        inside = (start >= 0) & (start + length < self.stride)
        start, row = start[inside], row[inside]
        doc = document_of(first, start)
        whole = doc == document_of(first, start + length - 1)
        start, row, doc = start[whole], row[whole], doc[whole]
        for turn in range(1, length):
            offset = order[row, turn]
            wanted, place = words[row, offset], start + offset
            fits = self.has(wanted, place)
            for shift in (s for k in range(1, slop + 1) for s in (-k, k)):
                near = np.clip(place + shift, 0, self.stride - 2)
                fits |= self.has(wanted, near) & (document_of(first, near) == doc)
            start, row, doc = start[fits], row[fits], doc[fits]
        return start, row


def _search(asked: list[tuple[np.ndarray, np.ndarray]], slop: int) -> Callable[[Iterator[Segment]], Iterator[pa.RecordBatch]]:
    """Runs of words that lie in a phrase, and the phrases of each document."""

    def run(segments: Iterator[Segment]) -> Iterator[pa.RecordBatch]:
        for segment in segments:
            if not len(segment.terms):
                continue
            places, first = Places(segment), segment.first
            cover = np.zeros(places.stride + 1, dtype=np.int64)
            for terms, keys in asked:
                for reach in sorted({0, slop}):
                    start, which = places.find(terms, reach)
                    if not reach:
                        np.add.at(cover, start, 1)
                        np.add.at(cover, start + terms.shape[1], -1)
                    doc, phrase = np.unique(np.stack([document_of(first, start), keys[which]]), axis=1)
                    yield _rows(segment, doc, phrase=phrase, near=np.full(len(doc), reach > 0))
            covered = np.cumsum(cover)[:-1] > 0
            border = np.zeros(len(covered), dtype=bool)
            border[first] = True
            before = np.concatenate([[False], covered[:-1]])
            begins = np.flatnonzero(covered & (~before | border))
            ends = np.flatnonzero(before & (~covered | border))
            doc = document_of(first, begins)
            yield _rows(segment, doc, begin=begins - first[doc], end=ends - first[doc])

    return run


def _rows(segment: Segment, doc: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    kinds = {"begin": pa.int64(), "end": pa.int64(), "phrase": pa.int64(), "near": pa.bool_()}
    columns = [pa.array(values[c], t) if c in values else pa.nulls(len(doc), t) for c, t in kinds.items()]
    columns = [pa.array(np.full(len(doc), segment.number)), pa.array(segment.first[doc]), *columns]
    return pa.RecordBatch.from_arrays(columns, ["segment", "first", *kinds])


def find_phrases(index: DataFrame, asked: DataFrame, slop: int = 0) -> DataFrame:
    """Where the documents of ``index`` have the phrases ``asked (phrase, terms)``.

    Documents are given by ``segment`` and ``first``. Rows have either ``begin`` and ``end`` of a run of words
    that lie in some phrase, or a ``phrase`` and whether it was found ``near`` by.
    """
    unique = asked.select("phrase", "terms").dropDuplicates(["phrase"])
    slices = asked.count() // SLICE_PHRASES + 1
    hits = index.sparkSession.createDataFrame([], _HITS)
    for turn in range(slices):
        part = unique.where(F.pmod("phrase", F.lit(slices)) == turn)
        rows = part.collect()
        groups = []
        for length in sorted({len(r.terms) for r in rows}):
            same = [r for r in rows if len(r.terms) == length]
            groups.append((np.array([r.terms for r in same]), np.array([r.phrase for r in same])))
        lists = index.join(part.select(F.explode("terms").alias("term")).distinct(), "term", "left_semi")
        hits = hits.unionByName(whole_segments(lists, index).mapInArrow(by_segment(_search(groups, slop)), _HITS))
    return hits


def contaminated(index: DataFrame, items: DataFrame, window: int = WINDOW, least_words: int = 1) -> DataFrame:
    """What ``index`` keeps of the documents that hold a phrase of at least ``least_words`` words of an item."""
    asked = phrases(items, window).where(F.size("terms") >= least_words)
    asked = materialize(asked, f"{run_dir(index.sparkSession, 'passages')}/phrases")
    held = find_phrases(index, asked).where("begin IS NOT NULL").select("segment", "first")
    return index.where("term IS NULL AND n > 0").join(held, ["segment", "first"], "left_semi").select("doc.*")


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Benchmark passages of ``items (item_id, text)`` in the documents of ``index``, one row per document.

    ``index`` comes from ``write_index``. Returns the columns that it keeps and ``n_words``, ``spans`` (begin
    and end of the runs of words that lie in some phrase), ``items`` (sorted ids of items with a phrase in
    the text, as strings) and ``near_items`` (the same, allowing for ``slop``).
    """
    folder = run_dir(index.sparkSession, "passages")
    owners = materialize(phrases(items, window), f"{folder}/phrases")
    hits = materialize(find_phrases(index, owners, slop), f"{folder}/hits")

    place = ["segment", "first"]
    spans = hits.where("begin IS NOT NULL").groupBy(*place)
    spans = spans.agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    ids = hits.where("phrase IS NOT NULL").join(owners.select("phrase", "item_id"), "phrase").groupBy(*place)
    ids = ids.agg(
        *[
            F.array_sort(F.collect_set(F.when(F.col("near") == near, F.col("item_id")))).alias(name)
            for name, near in (("items", False), ("near_items", slop > 0))
        ]
    )
    # Documents without words share their place with the next one, and have no hits.
    docs = index.where("term IS NULL").select(
        "segment", F.when(F.col("n") > 0, F.col("first")).alias("first"), F.col("n").cast("bigint").alias("n_words"), "doc"
    )
    found = docs.join(spans, place, "left").join(ids, place, "left")
    empty = {"spans": "array<struct<begin:bigint,end:bigint>>", "items": "array<string>", "near_items": "array<string>"}
    filled = [F.coalesce(c, F.array().cast(t)).alias(c) for c, t in empty.items()]
    return found.select("doc.*", "n_words", *filled)


def hit_words(spans: str) -> Column:
    """Number of distinct words in a column of spans, which may overlap."""
    zero = F.lit(0).cast("bigint")

    def add(so_far: Column, span: Column) -> Column:
        new = F.greatest(zero, span["end"] - F.greatest(so_far["to"], span["begin"]))
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(so_far["to"], span["end"]).alias("to"))

    return F.aggregate(F.array_sort(spans), F.struct(zero.alias("n"), zero.alias("to")), add, lambda total: total["n"])


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    index = write_index(table(spark, root, "documents"), f"{run_dir(spark, 'word-index')}/documents")
    found = find_passages(index, table(spark, root, "benchmark"))
    hit = hit_words("spans")
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
