"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams (one to four characters) that occur in
both, divided by the root of the product of their own numbers: a blended-spectrum presence kernel.
A sample of labelled texts gives landmarks; kernel values to the landmarks, whitened by their own
kernel matrix (the Nyström method), are the features of a ridge regression with one output per
language. Landmarks, whitening and regression are linear in the n-grams, so they fold into one
weight matrix, and a batch of texts is scored by one matrix product.

The best score names the nearest language even for a text in none of them, as the scores of all add up
to about the same. So ``familiar`` takes each language alone: how common the text's n-grams are among
that language's texts, at best, above the least to expect of a text in its own language. That least
comes from the sample, each text held out in turn; below 0, a text is in no learned language. Without
a language of ``LEAST_TEXTS`` texts in the sample there is no such bound, and no text falls below it.

The sample is bounded: about ``per_language`` texts of each language, chosen by a hash of the id.
Each gives a bit set of fixed size, and only these reach the driver. Every text is scored whole.

Rows: texts that are null or have no letter are ``und`` with score 0. Rows without a label, or with
``train`` not true, are never learned from. Without any labelled row all texts are ``und``. Repeated
rows each give a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cantonal.llm.words import chunks
from cantonal.session import table

UNKNOWN = "und"
ORDERS = (1, 2, 3, 4)
#: N-grams are hashed into so many places.
PLACES = 1 << 14
PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-3
LEAST_TEXTS = 20
#: Standard deviation of the logarithms in ``LanguageModel.common`` over the n-grams of a text, about.
SPREAD = 2.0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: One row per n-gram place, one column per language.
    weights: np.ndarray
    #: The logarithm of the share of a language's texts that have an n-gram, in the same order.
    common: np.ndarray
    #: The least closeness to expect of a text in its own language: slope over the logarithm of its n-grams, and start.
    least: np.ndarray


def present(texts: list[str | None]) -> np.ndarray:
    """Which n-gram places each text has, as a matrix of truth values.

    Letters count in lower case; a run of anything else counts as one space.
    """
    out = np.zeros((len(texts), PLACES), dtype=bool)
    for i, text in enumerate(texts):
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        # Letters beyond ASCII start at U+00AA; signs among them are rare enough to be learned.
        letter = ((codes >= 97) & (codes <= 122)) | (codes >= 0xAA)
        plain = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint32)
        plain = plain[(plain != 32) | np.concatenate([[True], plain[:-1] != 32])]
        gram = np.zeros(len(plain), dtype=np.uint32)
        for order in ORDERS:
            if len(plain) < order:
                break
            gram = gram[: len(plain) - order + 1] * np.uint32(0x01000193) + plain[order - 1 :]
            out[i, (gram * np.uint32(0x9E3779B1) + np.uint32(order)) >> np.uint32(32 - 14)] = True
    return out


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for lo, hi in chunks(texts):
            bits = np.packbits(present(texts[lo:hi]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(lo, hi - lo), pa.array([b.tobytes() for b in bits], pa.binary())],
                ["lang", "bits"],
            )


def closeness(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """How common a text's n-grams are on average; few of them say little, so a standard error is granted."""
    size = np.maximum(grams.sum(axis=1), 1).reshape(-1, *[1] * (common.ndim - 1))
    return grams @ common / size + SPREAD / np.sqrt(size)


def commonness(grams: np.ndarray, label: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """How common each n-gram is in each language, and the least closeness to expect of the languages' own texts.

    Longer texts have more of the rare n-grams, so the least is a line over the logarithm of their number.
    """
    common, near, size = [], [], []
    for language in range(count):
        own = grams[label == language]
        having = own.sum(axis=0)
        common.append(np.log((having + 0.5) / (len(own) + 1)))
        if len(own) >= LEAST_TEXTS:
            # Every text is measured by the others.
            near.append(closeness(own, np.log(np.maximum(having - 0.5, 0.5) / len(own))))
            size.append(np.log(np.maximum(own.sum(axis=1), 1)))
    line = np.array([0.0, -np.inf])
    if near:
        near, size = np.concatenate(near), np.concatenate(size)
        slope = min(0.0, np.cov(size, near)[0, 1] / max(np.var(size), 1e-9))
        low, middle = np.quantile(near - slope * size, [0.001, 0.5])
        # Texts outside the sample may lie lower, by a third of the way from the middle to the lowest.
        line = np.array([slope, low - (middle - low) / 3])
    return np.stack(common, axis=1).astype(np.float32), line


def fit(languages: Sequence[str], grams: np.ndarray, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Learn from the n-gram rows of labelled texts; every language gets as many landmarks as the others."""
    names, label = np.unique(np.array(languages, dtype=object), return_inverse=True)
    unit = grams / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
    turn = np.argsort([np.sum(label[:i] == label[i]) for i in range(len(label))], kind="stable")
    marks = unit[turn[:landmarks]]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    kept = values > 1e-6 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = unit @ marks.T @ whiten
    features = np.hstack([features, np.ones((len(features), 1))])
    target = np.where(label[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Languages count alike, however many texts each has.
    weight = 1.0 / np.bincount(label)[label][:, None]
    solved = np.linalg.solve(
        features.T @ (weight * features) + ridge * np.eye(features.shape[1]), features.T @ (weight * target)
    )
    folded = marks.T @ whiten @ solved[:-1]
    weights = np.vstack([folded, solved[-1:]]).astype(np.float32)
    return LanguageModel(tuple(names), weights, *commonness(grams, label, len(names)))


def train(docs: DataFrame, may_learn: Column, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model to a bounded sample of the rows of ``docs (doc_id, text, lang)`` that may be learned from."""
    labelled = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.groupBy("lang").count()
    # The share of a language's rows that gives about the wanted number.
    share = F.lit(float(per_language)) / F.col("count")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    shares = {r["lang"]: r["share"] for r in counts.select("lang", share.alias("share")).collect()}
    if not shares:
        return None
    wanted = F.create_map(*[F.lit(v) for pair in shares.items() for v in pair])[F.col("lang")]
    sample = labelled.where(draw < wanted).select("text", "lang").mapInArrow(_sample, "lang string, bits binary")
    rows = sample.orderBy("lang", "bits").collect()
    if not rows:
        return None
    bits = np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), -1)
    return fit([r["lang"] for r in rows], np.unpackbits(bits, axis=1).astype(np.float32))


def scores(model: LanguageModel, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One score per text and language, 1 for a clear member and 0 for a clear stranger; and ``familiar`` per text."""
    grams = present(texts).astype(np.float32)
    size = np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))
    score = np.clip((grams @ model.weights[:-1] / size + model.weights[-1] + 1) / 2, 0, 1)
    slope, start = model.least
    return score, closeness(grams, model.common).max(axis=1) - (2 * slope * np.log(size[:, 0]) + start)


def _predict(model: LanguageModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for lo, hi in chunks(texts):
                part, best, familiar = texts[lo:hi], np.zeros(hi - lo), np.zeros(hi - lo)
                names = np.full(hi - lo, UNKNOWN, dtype=object)
                # In slices, as short texts are many to a chunk.
                for at in range(0, (hi - lo) if model else 0, 512):
                    found, familiar[at : at + 512] = scores(model, part[at : at + 512])
                    best[at : at + 512] = found.max(axis=1)
                    names[at : at + 512] = np.array(model.languages, dtype=object)[found.argmax(axis=1)]
                for i, text in enumerate(part):
                    if not text or not any(map(str.isalpha, text)):
                        names[i], best[i], familiar[i] = UNKNOWN, 0.0, 0.0
                kept = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns[1:], pa.array(names, pa.string()), pa.array(best), pa.array(familiar)],
                    [*kept.schema.names[1:], "lang_pred", "score", "familiar"],
                )

    return run


def identify(docs: DataFrame, model: LanguageModel | None, keep: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` (0 to 1) and ``familiar`` of each row's whole text."""
    rows = docs.select(F.col("text").alias("_text"), *keep)
    found = [("lang_pred", StringType()), ("score", DoubleType()), ("familiar", DoubleType())]
    return rows.mapInArrow(_predict(model), StructType([*rows.schema.fields[1:], *(StructField(*f) for f in found)]))


def held_out() -> Column:
    """A fixed quarter of the ids, never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with a held-out quarter to measure accuracy on."""
    docs = table(spark, root, "documents")
    model = train(docs, ~held_out())
    return identify(docs, model, ["doc_id", held_out().alias("held_out")]).drop("familiar")
