"""Exact token counts of every prefix of a text, for sentencepiece BPE models.

The count of a prefix follows from shorter prefixes: its last token is the one piece that ends
there and that the model leaves whole after the last token of the prefix before it. Working from
left to right therefore gives the exact count at every character. No piece of a supported model
reaches across the start of a space or line break, so words are independent and each distinct
word is worked out once for many texts.

The counts are stored as ``steps``: one signed byte a character, the change of the count there.
How many tokens a cut text has, or how much text fits a budget, is then a sum over bytes; nothing
is encoded again.

Rows: null and empty texts have no tokens and no steps. Special strings inside texts are ordinary
text, as by the library's default. Repeated rows and other columns are kept as they are.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from cantonal.session import table

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
WORD = re.compile("[ \n]*[^ \n]+|[ \n]+")
#: Characters handled at once and distinct words and pairs of tokens remembered, which bound a task's memory.
CHUNK_CHARS = 8_000_000
KNOWN_WORDS = 1_000_000
KNOWN_PAIRS = 1_000_000


class PrefixCounter:
    """Counts the tokens of all prefixes of words under one model."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto()
        proto.ParseFromString(model)
        pieces = [p.piece.replace("▁", " ") for p in proto.pieces if p.type == 1]
        form = proto.normalizer_spec
        if (
            proto.trainer_spec.model_type != 2
            or form.precompiled_charsmap
            or form.remove_extra_whitespaces
            or not form.add_dummy_prefix
            or any(p.type in (4, 5) for p in proto.pieces)
            or any(re.search("[^ ] |.\n|\n.", p) for p in pieces)
        ):
            raise ValueError("needs a BPE model without normalization, user symbols and pieces that span words")
        self.encoder = SentencePieceProcessor(model_proto=model)
        ids = [self.encoder.piece_to_id(p.replace(" ", "▁")) for p in pieces]
        self.pieces = {p: i for p, i in zip(pieces, ids, strict=True) if self._encoded(p) == [i]}
        self.longest = max(map(len, pieces))
        self.whole: dict[int, bool] = {}
        self.steps: dict[str, bytes] = {}

    def _encoded(self, text: str) -> list[int]:
        """Tokens of ``text`` inside a line: after a line break, a token of its own, no space is put before it."""
        return self.encoder.encode("\n" + text)[2:]

    def learn(self, words: set[str]) -> None:
        """Work out the steps of ``words``; in sorted order, each continues the start it shares.

        ``last`` and ``ids`` hold the last token of each prefix, ``counts`` its number of tokens. Whether
        the model leaves two tokens whole side by side is asked once for each pair.
        """
        last, ids, counts, steps, known = [""], [-1], [0], [], ""
        pieces, whole, longest = self.pieces, self.whole, self.longest
        for key in sorted(words):
            word = key if key[:1] in (" ", "\n") and key else " " + key
            same = 0
            for a, b in zip(known, word):
                if a != b:
                    break
                same += 1
            del last[same + 1 :], ids[same + 1 :], counts[same + 1 :], steps[same:]
            for end in range(same + 1, len(word) + 1):
                # Most often the last token grows by this character, or the character starts a new one.
                shorter, first = end - 1, max(0, end - longest)
                start = max(first, shorter - len(last[-1]))
                while start >= first:
                    text = word[start:end]
                    piece = pieces.get(text)
                    if piece is not None:
                        before = ids[start]
                        pair = before << 32 | piece
                        fits = before < 0 or whole.get(pair)
                        if fits is None:
                            fits = whole[pair] = self._encoded(last[start] + text) == [before, piece]
                        if fits:
                            count = counts[start] + 1
                            break
                    start = shorter
                    shorter -= 1
                else:
                    # A character outside the vocabulary is spelled in bytes and joins nothing.
                    text, piece = "", -1
                    count = counts[-1] + len(word[end - 1].encode("utf-8", "replace"))
                last.append(text)
                ids.append(piece)
                steps.append((count - counts[-1]) & 255)
                counts.append(count)
            known = word
            self.steps[key] = bytes(steps)

    def count(self, texts: Sequence[str]) -> list[bytes]:
        """The steps of each text."""
        parts = [self._words(t) for t in texts]
        distinct = set().union(*parts)
        if len(self.steps) + len(distinct) > KNOWN_WORDS:
            # What recurs in these texts is likely to recur in the next.
            self.steps = {w: self.steps[w] for w in distinct if w in self.steps}
        if len(self.whole) > KNOWN_PAIRS:
            self.whole.clear()
        self.learn(distinct - self.steps.keys())
        out = []
        for text, words in zip(texts, parts, strict=True):
            steps = b"".join(map(self.steps.__getitem__, words))
            # The model reads a text as if a space stood before it.
            out.append(bytes([(steps[0] + steps[1]) & 255]) + steps[2:] if text else b"")
        return out

    @staticmethod
    def _words(text: str) -> list[str]:
        """Independent parts of the text with a space before it.

        A part without a space or line break at its start stands for itself after one space.
        """
        text = text.replace("▁", " ")  # the same to the model
        if text[:1] == " " or "  " in text:
            return WORD.findall(" " + text)
        return text.replace("\n", " \n").split(" ")


def count_at(steps: bytes, n_chars: int) -> int:
    """Tokens of the first ``n_chars`` characters."""
    return int(np.frombuffer(steps, np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix that has ``budget`` tokens at most."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


#: The counter last used in this process; its words help the next task.
_LAST: dict[bytes, PrefixCounter] = {}


def _counter(model: bytes) -> PrefixCounter:
    if model not in _LAST:
        _LAST.clear()
        _LAST[model] = PrefixCounter(model)
    return _LAST[model]


def _count(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            texts, lo = [t or "" for t in batch.column(0).to_pylist()], 0
            while lo < len(texts):
                hi, size = lo + 1, len(texts[lo])
                while hi < len(texts) and size + len(texts[hi]) <= CHUNK_CHARS:
                    size += len(texts[hi])
                    hi += 1
                steps = counter.count(texts[lo:hi])
                totals = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
                kept = batch.slice(lo, hi - lo).columns[1:]
                names = [*batch.schema.names[1:], "n_tokens", "steps"]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(totals, pa.int64()), pa.array(steps, pa.binary())], names)
                lo = hi

    return run


def prefix_counts(docs: DataFrame, model_file: str, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``n_tokens`` and ``steps`` of each row's whole text.

    The model file (under a megabyte as a rule) is read here and sent along with the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    rows = docs.select(F.col(text).alias("_text"), *keep)
    fields = [*rows.schema.fields[1:], StructField("n_tokens", LongType()), StructField("steps", BinaryType())]
    return rows.mapInArrow(_count(model), StructType(fields))


def token_counts_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    docs = table(spark, root, "documents")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL)
    counted = prefix_counts(docs, model, keep=("doc_id", "n_bytes"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
