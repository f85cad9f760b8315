"""Fingerprints of documents by locally consistent parsing.

A text is cut into phrases by what stands near each cut alone, so a passage is parsed alike wherever
it occurs, but for its ends. Each level works on the names of the one below:

1. Repeats of one name in a row become one name.
2. Deterministic coin tossing: every name gets a label, the lowest bit in which it differs from its
   left neighbour, with that bit's value. Neighbours keep different labels, and after a few turns
   only six labels are left.
3. A phrase begins where a label is greater than both its neighbours. Its name is a hash of the
   names in it.

Levels follow until a text is one phrase. The fingerprint keeps the least of ``HASHES`` hash functions
over the names of the upper levels, whose phrases are about ``2.5 ** LEVEL`` characters long or more;
two fingerprints agree in about the share of names that both texts have. ``likeness`` turns that
into the share of the texts that is common: about a half where half of a text was replaced.

Null texts are empty, and empty texts are alike. A text of any length is parsed whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.llm.words import chunks, mix, powers
from cantonal.operators.fence import bucket_count
from cantonal.session import table

#: Hash functions of a fingerprint; each takes two of its hexadecimal digits.
HASHES = 128
#: The lowest level whose phrases count.
LEVEL = 2
#: Turns of coin tossing that bring 64-bit names down to six labels.
TURNS = 5

_SEEDS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).reshape(2, HASHES)
_RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The lowest differing bit of each label against its left neighbour, and its value.

    The ``first`` label of a text is compared with one that differs in bit 0.
    """
    before = np.roll(labels, 1)
    before[first] = labels[first] ^ labels.dtype.type(1)
    differ = labels ^ before
    lowest = differ & (~differ + differ.dtype.type(1))
    place = np.bitwise_count(lowest - lowest.dtype.type(1)).astype(np.uint8)
    return 2 * place + ((labels & lowest) != 0)


def _named(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One name for each run of names from one start to the next."""
    sizes = np.diff(np.append(starts, len(names)))
    place = np.arange(len(names)) - np.repeat(starts, sizes)
    return mix(np.add.reduceat(mix(names) * powers(int(sizes.max()))[place], starts) + sizes.astype(np.uint64))


def parse(names: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrases one level up: their names, and the offsets of the texts, none of which is empty."""
    first = np.zeros(len(names), dtype=bool)
    first[edges[:-1]] = True
    new = first | (np.diff(names, prepend=names[:1]) != 0)
    starts = np.flatnonzero(new)
    if len(starts) < len(names):
        # A single name stays as it is; only repeats are renamed.
        sizes = np.diff(np.append(starts, len(names))).astype(np.uint64)
        names = np.where(sizes > 1, mix(names[starts] + mix(sizes)), names[starts])
        first, edges = first[starts], np.searchsorted(starts, edges)
    labels = names
    for _ in range(TURNS):
        labels = _toss(labels, first)
    after = np.roll(labels, -1)
    last = np.roll(first, -1)
    starts = np.flatnonzero(first | ((labels > np.roll(labels, 1)) & (labels > after) & ~last))
    return _named(names, starts), np.searchsorted(starts, edges)


def counted_phrases(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases that count, with the text of each, in the order of the texts.

    These are the phrases from ``LEVEL`` up, and the whole of a text that is one phrase before that.
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    at, level = np.flatnonzero(sizes), 0
    edges = np.concatenate([[0], np.cumsum(sizes[at])])
    names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    found, owners = [names[:0]], [at[:0]]
    while len(at):
        names, edges = parse(names, edges)
        level += 1
        sizes = np.diff(edges)
        whole = sizes == 1
        last = np.repeat(whole, sizes)
        counts = last | (level >= LEVEL)
        found.append(names[counts])
        owners.append(np.repeat(at, sizes)[counts])
        names, at, edges = names[~last], at[~whole], np.concatenate([[0], np.cumsum(sizes[~whole])])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], owner[order]


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``HASHES`` bytes for each text; empty texts have zeros."""
    out = np.zeros((len(texts), HASHES), dtype=np.uint8)
    names, owner = counted_phrases(texts)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(starts):
        for k, (flip, factor) in enumerate(_SEEDS.T):
            least = np.minimum.reduceat((names ^ flip) * (factor | np.uint64(1)), starts)
            out[owner[starts], k] = mix(least) >> np.uint64(56)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the texts that is common, from 0 to 1, for rows of fingerprints."""
    agree = (a == b).mean(axis=1)
    # Bytes of different names agree once in 256.
    common = np.clip((agree - 1 / 256) / (1 - 1 / 256), 0, 1)
    return 2 * common / (1 + common)


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following``, or all of it."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document against the one after it; rows marked ``guest`` only stand after the last of a bucket."""
    held: tuple[int, int | None, bool, str] | None = None
    for batch in batches:
        buckets, ids, guests, texts = (batch.column(c).to_pylist() for c in ("bucket", "doc_id", "guest", "text"))
        rows = list(zip(buckets, ids, guests, [t or "" for t in texts], strict=True))
        rows = rows if held is None else [held, *rows]
        if not rows:
            continue
        held = rows[-1]
        # Two texts are parsed for each row, and rows overlap by one from run to run.
        for lo, hi in chunks([r[3] for r in rows[:-1]]):
            part = rows[lo : hi + 1]
            pairs = [i for i, r in enumerate(part[:-1]) if not r[2]]
            if not pairs:
                continue
            changed = [edited(part[i][3], part[i + 1][3]) for i in pairs]
            own, new = fingerprints([r[3] for r in part]), fingerprints(changed)
            now, after = np.array(pairs), np.array(pairs) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part[i][1] for i in pairs], pa.int64()),
                    pa.array([len(part[i][3]) for i in pairs], pa.int64()),
                    pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed]),
                    pa.array([own[i].tobytes().hex() for i in pairs]),
                    pa.array([f.tobytes().hex() for f in new]),
                    pa.array(likeness(own[now], new)),
                    pa.array(likeness(own[now], own[after])),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def beside_next(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` in buckets of descending ``doc_id``, each ended by the document after it.

    Texts are shuffled once. The first document of every bucket is also added to the bucket before
    it as a ``guest``, and the very first to the last bucket, so each document has its successor at
    hand. Missing ids come last.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "text",
        # The complement falls as the id rises, and never overflows.
        F.coalesce(F.bitwise_not(F.col("doc_id").cast("bigint")), F.lit(2**63 - 1)).alias("place"),
    )
    buckets = bucket_count(docs)
    bounds = rows.agg(F.percentile_approx("place", [i / buckets for i in range(1, buckets)])).first()[0] or []
    cuts = F.array(*[F.lit(b) for b in sorted(set(bounds))]) if bounds else F.array().cast("array<bigint>")
    rows = rows.withColumn("bucket", F.size(F.filter(cuts, lambda cut: cut < F.col("place"))))
    tops = sorted(tuple(r) for r in rows.groupBy("bucket").agg(F.min("place")).collect())
    guests = [(top, tops[k - 1][0]) for k, (_, top) in enumerate(tops)]
    guests = docs.sparkSession.createDataFrame(guests, "place bigint, before int")
    # One row per bucket, whose number is that of the shuffle partitions.
    rows = rows.join(F.broadcast(guests), "place", "left")
    own = F.struct(F.col("bucket").alias("to"), F.lit(False).alias("guest"))
    more = F.struct(F.col("before").alias("to"), F.lit(True).alias("guest"))
    copies = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, more))
    rows = rows.select("doc_id", "place", "text", F.inline(copies)).withColumnRenamed("to", "bucket")
    return rows.repartition("bucket").sortWithinPartitions("bucket", "guest", "place", F.xxhash64("text"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs (doc_id, text)``, and how far an edit and the next document change them.

    The next document is that with the next smaller id, and the first one after the last. An edit
    replaces the second half of a text by the start of the next. Returns a row per document:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. Rows that share an id go by a hash of their texts, and missing ids come last.
    """
    rows = beside_next(docs).select("bucket", "doc_id", "guest", "text")
    return rows.mapInArrow(_compare, _RESULT)


def fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents."""
    return compare_with_next(table(spark, root, "documents"))
