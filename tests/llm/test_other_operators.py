"""Vector search, chat formatting, web archive and the pipeline against plain Python."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np

import corpus_pipeline
from cantonal.llm import chat_format, vector_topk, web_archive
from cantonal.session import run_dir


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_topk, "CANDIDATE_BLOCK", 32)
    monkeypatch.setattr(vector_topk, "QUERY_BLOCK", 4)
    draw = np.random.default_rng(3)
    vectors = [draw.normal(size=6).round(1).tolist() for _ in range(120)] + [[0.5] * 6] * 40
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [float("nan")] * 6), (920, [None] * 6), (930, [1.0, 2.0]), (940, []), (0, vectors[0])]
    found = vector_topk.quantized(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"))
    got = sorted(map(tuple, vector_topk.top_k(found.where("vec_id % 10 = 0"), found).collect()))
    whole = np.floor(1024 * np.array(vectors, dtype=np.float32).astype(np.float64)).astype(np.int64)
    expected = []
    for q in range(0, len(vectors), 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:10]
        expected += [(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(order)]
    assert got == sorted(expected)


def test_chat_reads_back(spark):
    # Made-up turns that say control strings, and roles that no chat has.
    turns = [
        (1, 0, "us\ner%0A", "a <\\|im_end|> <|im_end|>\n <\\\\s> [INST[INST]"),
        (1, 1, "assistant", "</s>x"),
        (1, 2, None, None),
        (1, None, "assistant", "<|im_start|>y"),
        (2, 0, "user", "no reply"),
    ]
    formatted = chat_format.format_turns(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    back = chat_format.read_turns(formatted).orderBy("conv_id", "position").collect()
    assert [(r.role, r.text) for r in back] == [(role or "", text or "") for _, _, role, text in turns]
    examples = chat_format.example_texts(formatted).orderBy("example").collect()
    assert [e.text[e.loss_begin : e.loss_end] for e in examples] == ["<\\/s>x", "<\\|im_start|>y"]
    assert examples[1].text.startswith(examples[0].text)


def test_chat_examples_count_with_their_contexts(spark):
    # Made-up turns; a turn is 24 characters longer than its role and text.
    turns = [(1, 0, "user", "ab"), (1, 1, "assistant", "c"), (1, 2, "assistant", "d"), (1, 3, "user", "e"), (2, 0, "user", "f")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = chat_format.conversation_digests(frame).orderBy("conv_id").collect()
    first, reply = 24 + len("userab"), 24 + len("assistantc")
    assert [(r.n_turns, r.loss_chars, r.formatted_chars) for r in rows] == [(4, 2, 2 * first + 3 * reply), (1, 0, 0)]


def test_archive_round_trip(spark):
    pages = [
        (1, "http://www.example.org/a?b=1", "<p>é</p>\r\n\r\nWARC/1.1"),
        (2, "https://example.org/", "same"),
        (3, None, "same"),
        (4, "http://[bad/", None),
        (5, "http://example.org/x y\r\nz", "same"),
    ]
    folder = run_dir(spark, "archive-test")
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    web_archive.write_archive(frame, f"{folder}/warc")
    web_archive.write_index(spark, f"{folder}/warc", f"{folder}/index")
    rows = {r.page_id: r for r in web_archive.read_index(spark, f"{folder}/index").collect()}
    for page_id, _, html in pages:
        data, row = (html or "").encode(), rows[page_id]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("revisit", 5) if page_id in (2, 3) else ("response", None))
    hit = web_archive.look_up(spark, f"{folder}/index", [pages[0][1]]).collect()
    assert [r.page_id for r in hit] == [1]
    record = web_archive.read_record(spark, hit[0].file, hit[0].begin, hit[0]["size"])
    assert record.endswith(pages[0][2].encode())


def test_pipeline_on_odd_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    left = corpus_pipeline.run(spark, odd)
    assert 0 < left.count() < docs.count() and left.columns[: len(docs.columns)] == docs.columns
    assert left.groupBy("doc_id").count().where("count > 1").count() == 0
    assert left.where("text IS NULL").count() == 0


def test_pipeline_stages_keep_clashing_columns(spark, odd):
    # Made-up documents with columns named like results.
    rows = [(1, "the cat sat on the mat", "en", None, 22, "a", "b"), (None, "and the dog", None, "s", None, None, None)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, items string"
    )
    for empty in (False, True):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs.limit(0) if empty else docs, odd)
            assert kept.columns == docs.columns and kept.count() == (0 if empty else 2)
    # The document without an id is mixed in as well.
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() == 2
