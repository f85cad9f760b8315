"""Format conversations as training examples, one for every assistant turn.

Each assistant turn is an example of its own: all turns before it are its context, and only its
reply is trained on. Every example is written out with its whole context, so their texts together
grow with the square of a conversation's length; each is made from the turns as they pass in order.

A turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with a line break. Control
strings inside texts get a backslash after their first character (one more where there are some
already), so none of them can act as control, and reading takes it out again.

Rows: turns are ordered by number (null last), then role and text. A null role or text is an empty
one. Repeated rows are repeated turns. A conversation without assistant turns gives no example.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
#: The first character of a control string, backslashes, and the rest of it.
_CONTROL = r"([<\[])%s(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL % "", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL % r"\\", "$1$2$3")


def format_turns(conversations: DataFrame) -> DataFrame:
    """The formatted text of ``conversations (conv_id, turn, role, text)``, one row per turn.

    ``position`` counts the turns from 0, ``piece`` is the turn's part of the conversation's text and
    ``begin`` where it begins there. For assistant turns, ``example`` numbers the example from 0, and
    ``loss_begin`` and ``loss_end`` bound the trained text; for others these are null.
    """
    # Roles stand on a line of their own, so a line break in one is spelled out.
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    turns = conversations.select(
        "conv_id",
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        head.alias("_head"),
        escape(F.coalesce("text", F.lit(""))).alias("_body"),
    )
    turns = turns.withColumn("piece", F.concat("_head", "_body", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "_body")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size, trained = F.length("piece"), F.col("role") == TRAINED_ROLE
    placed = turns.select(
        "conv_id",
        (F.row_number().over(order) - 1).alias("position"),
        "piece",
        (F.sum(size).over(so_far) - size).alias("begin"),
        F.sum(trained.cast("int")).over(so_far).alias("_examples"),
        F.when(trained, F.length("_head")).alias("_skip"),
        F.length("_body").alias("_size"),
    )
    return placed.select(
        "conv_id",
        "position",
        "piece",
        "begin",
        F.when(F.col("_skip").isNotNull(), F.col("_examples") - 1).alias("example"),
        (F.col("begin") + F.col("_skip")).alias("loss_begin"),
        (F.col("begin") + F.col("_skip") + F.col("_size")).alias("loss_end"),
    )


def with_examples(formatted: DataFrame) -> DataFrame:
    """All turns with ``example_text``: for an assistant turn its example, context and reply, else null."""
    order = Window.partitionBy("conv_id").orderBy("position")
    pieces = F.collect_list("piece").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return formatted.withColumn("example_text", F.when(F.col("example").isNotNull(), F.array_join(pieces, "")))


def example_texts(formatted: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Written-out examples ``(conv_id, example, text, loss_begin, loss_end)``.

    ``wanted (conv_id, example)`` names some of them; without it, all are written.
    """
    if wanted is not None:
        formatted = formatted.join(wanted.select("conv_id").distinct(), "conv_id", "left_semi")
    out = with_examples(formatted).where("example IS NOT NULL")
    if wanted is not None:
        out = out.join(wanted, ["conv_id", "example"], "left_semi")
    return out.select("conv_id", "example", F.col("example_text").alias("text"), "loss_begin", "loss_end")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Roles and texts read back from the formatted pieces; of each example, the text under its loss mask and its size."""
    head = F.locate("\n", F.col("piece"))
    role = unescape(F.substring("piece", F.lit(len(START) + 1), head - len(START) - 1))
    role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    body = F.substring("piece", head + 1, F.length("piece") - head - len(END))
    size = (F.col("loss_end") - F.col("loss_begin")).cast("int")
    loss = F.substring("example_text", (F.col("loss_begin") + 1).cast("int"), size)
    return with_examples(formatted).select(
        "conv_id",
        "position",
        role.alias("role"),
        unescape(body).alias("text"),
        unescape(loss).alias("loss_text"),
        F.length("example_text").alias("size"),
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conversation = turns = loss = None
    counts = [0, 0, 0]
    done: list[tuple] = []

    def close() -> None:
        if turns is not None:
            done.append((conversation, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

    for batch in batches:
        for conv_id, role, text, loss_text, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if turns is None or conv_id != conversation:
                close()
                conversation, turns, loss, counts = conv_id, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            turns.update(f"{role}\n{text}\n".encode())
            loss.update((loss_text or "").encode())
            counts = [counts[0] + 1, counts[1] + len(loss_text or ""), counts[2] + (size or 0)]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
            done = []
    close()
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and sum up what can be read back from the result, one row per conversation.

    ``formatted_chars`` is the length of all its examples, contexts included.
    A digest runs through a conversation in order, so each is streamed through one task, turn by
    turn, without being held there.
    """
    turns = read_turns(format_turns(conversations)).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return turns.select("conv_id", "role", "text", "loss_text", "size").mapInArrow(
        _digest,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
