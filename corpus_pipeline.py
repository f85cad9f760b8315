"""Turn raw documents into a training mix.

``STAGES`` are run in order by ``run``. Each takes the documents that the one before it kept,
written as Parquet and read again, so a lost executor repeats one stage at most. All but the last
return the columns of ``documents``.

1. language: documents in no language that the labelled ones teach go.
2. near_duplicates: of documents with nearly the same wording, the one with the least id stays.
3. decontamination: documents that hold a benchmark passage go.
4. secrets: secrets are replaced by their kind; the documents stay.
5. mix: sources are mixed by weight; ``taken`` says how many words of a document the mix takes.

Null texts are no known language. Rows that repeat a document's id and text are dropped with the
near duplicates; different texts that share an id, or have none, are different documents. Further
columns are kept. No documents give no mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantonal.llm import decontamination, language_id, mixing, near_duplicates, secret_scan
from cantonal.llm.word_index import write_index
from cantonal.operators.fence import materialize
from cantonal.session import run_dir, table


#: Benchmark items of fewer words, such as "yes", stand in clean documents too and drop none.
LEAST_ITEM_WORDS = 8


def with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Some columns beside the whole row, whose own names can't clash with those of results."""
    return docs.select(*columns, F.struct("*").alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    model = language_id.train(docs, F.lit(True))
    if model is None:
        return docs
    found = language_id.identify(with_row(docs, "text"), model, keep=["_row"])
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("familiar") >= 0)).select("_row.*")


def with_keys(docs: DataFrame) -> DataFrame:
    """``(key, text, source, _row)``: the id is the key; where it is missing or repeated, a hash of id and text."""
    key, rows = F.col("doc_id").cast("bigint"), docs
    n_rows, n_ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if n_ids < n_rows:
        odd = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("_id"))
        rows = docs.join(odd.withColumn("_odd", F.lit(True)), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
        key = F.when(F.col("_odd"), hashed).otherwise(key)
    return rows.select(key.alias("key"), "text", "source", F.struct(*docs.columns).alias("_row"))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    rows = with_keys(docs)
    groups = near_duplicates.near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"))
    copies = groups.where("doc_id != class_id").select(F.col("doc_id").alias("key"))
    kept = rows.join(copies, "key", "left_anti")
    # Only rows with a hash for a key can be equal in id and text.
    once = kept.where(F.col("key") >= 1 << 62).dropDuplicates(["key"])
    return kept.where(F.col("key") < 1 << 62).unionByName(once).select("_row.*")


def decontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    # Equal texts hold the same passages, so a hash of the text is enough to find a document again.
    rows = docs.select(F.xxhash64("text", F.length("text")).alias("text_key"), "text", F.struct("*").alias("_row"))
    index = write_index(rows, f"{run_dir(spark, 'word-index')}/corpus", ["text_key"])
    found = decontamination.contaminated(index, table(spark, root, "benchmark"), least_words=LEAST_ITEM_WORDS)
    return rows.select("text_key", "_row").join(found, "text_key", "left_anti").select("_row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    found = secret_scan.find_secrets(with_row(docs, "doc_id", "text"), keep=["_row"])
    text = secret_scan.redacted(F.col("_row.text"), F.col("found"))
    changed = {"text": text, "n_chars": F.when(F.size("found") > 0, F.length(text)).otherwise(F.col("_row.n_chars"))}
    return found.select(*[changed.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    rows = with_keys(docs)
    taken = mixing.taken_words(mixing.mix_sources(rows.select(F.col("key").alias("doc_id"), "text", "source")))
    taken = taken.where("taken > 0").withColumnRenamed("doc_id", "key")
    rows = rows.select("key", "_row").join(taken, "key")
    return rows.select(*[F.col(f"_row.`{c}`") for c in docs.columns if c not in taken.columns[1:]], *taken.columns[1:])


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", decontaminated),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of the documents under ``root``."""
    folder = run_dir(spark, "corpus")
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"{folder}/{name}")
    return docs
