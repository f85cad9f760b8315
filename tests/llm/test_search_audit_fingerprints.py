"""Ranked search, the filter audit and fingerprints against plain Python, on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from cantonal.llm import filter_audit, fingerprints, ranked_search

WORDS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = "doc_id bigint, text string, lang string, term string, score string"


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_texts():
    """Invented rows: repeats, ties, empty and null texts, one very long text, words in many documents."""
    common = ["the", "And", "of", "é", "x1"]
    texts = [" ".join(common[: i % 5 + 1] + [f"w{i % 7}", f"rare{i}"] * (i % 3 + 1)) for i in range(60)]
    return [*texts, None, "", "...!", texts[3], texts[3], "the " * 4000, "WORD, word; word"]


def made_docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash", "clash") for i, t in enumerate(texts)], DOCS)


def expected_ranks(texts, items, k):
    docs = {i: Counter(words(t)) for i, t in enumerate(texts)}
    n_docs, n_words = sum(bool(c) for c in docs.values()), sum(sum(c.values()) for c in docs.values())
    df = Counter(w for c in docs.values() for w in c)
    out = set()
    for item, text in items.items():
        scores = Counter()
        for w in set(words(text)):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
            for i, c in docs.items():
                norm = 50 + 50 * sum(c.values()) * n_docs // n_words
                scores[i] += weight * (1000000000 * c[w] // (1000 * c[w] + 20 * norm))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("k", [3, 50])
def test_ranked_search(spark, tmp_path, monkeypatch, k):
    # Small segments and slices, so that scores carry over and queries are sent in several parts.
    monkeypatch.setattr("cantonal.llm.word_index.SEGMENT_CHARS", 200)
    monkeypatch.setattr(ranked_search, "SLICE_TERMS", 8)
    texts = made_texts()
    items = {1: "the and of", 2: "rare5 w5 THE word", 3: "unknown", 4: "", 5: texts[3], None: "w1 w2 w3 w4"}
    asked = [*items.items(), (5, texts[3]), (4, None)]
    index = ranked_search.index_documents(made_docs(spark, texts), str(tmp_path / "index"))
    found = ranked_search.rank_documents(index, spark.createDataFrame(asked, "item_id bigint, text string"), k).collect()
    assert {tuple(r) for r in found} == expected_ranks(texts, items, k)
    assert len(found) == len(expected_ranks(texts, items, k))


def test_ranked_search_of_nothing(spark, tmp_path):
    docs, items = made_docs(spark, ["one two"]), spark.createDataFrame([(1, "one")], "item_id int, text string")
    index = ranked_search.index_documents(docs, str(tmp_path / "some"))
    assert ranked_search.rank_documents(index, items.limit(0)).collect() == []
    empty = ranked_search.index_documents(docs.limit(0), str(tmp_path / "none"))
    assert ranked_search.rank_documents(empty, items).collect() == []


def expected_audit(rows):
    """``rows``: part, failing filters, good and toxic of each document."""
    parts, out = defaultdict(list), set()
    for part, *row in rows:
        parts[part].append(row)
    for part, docs in parts.items():
        steps, by_filter = [], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                earlier = sum(letter in d[0] for d in docs) - len(gone)
                alone = sum(d[0] == letter for d in docs)
                by_filter[letter] += len(gone)
                lost = (sum(d[1] for d in gone), sum(d[2] for d in gone))
                steps.append((part, "".join(order), step, len(left), len(gone), earlier, alone, *lost))
        out |= {(*s, by_filter[s[1][s[2] - 1]]) for s in steps}
    return out


def test_filter_audit(spark):
    long = " ".join(f"w{i}" for i in range(210))
    texts = [None, "", long, long, long, "W " * 300, long + " #", long.upper(), "a\x0b b\x1f c", long + "|", "W " * 300]
    langs = ["en", None, "en", "de", "en", "de", "en", "", "en", "de", "de"]
    docs = spark.createDataFrame([(i, t, l, "c", "c") for i, (t, l) in enumerate(zip(texts, langs, strict=True))], DOCS)
    labels = {0: (0, 1), 2: (1, 0), 4: (1, 1), 6: (None, 1), 10: (0, None)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    rows = []
    for i, (text, lang) in enumerate(zip(texts, langs, strict=True)):
        text, found = text or "", re.findall("[^\x20\x09-\x0d]+", text or "")
        fails = [
            len(found) < 200,
            100 * len(set(found)) < 50 * len(found),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search("[#$%&*|]", text)),
            text in [t or "" for t in texts[:i]],
        ]
        quality, toxic = labels.get(i, (0, 0))
        failing = "".join(f for f, failed in zip("ABCDE", fails, strict=True) if failed)
        rows.append((lang or "", failing, quality == 1, toxic == 1))
    found = filter_audit.audit(filter_audit.count_masks(docs, marks)).collect()
    assert {tuple(r) for r in found} == expected_audit(rows)
    assert len(found) == 3 * 600
    assert filter_audit.audit(filter_audit.count_masks(docs.limit(0), marks)).collect() == []


def test_next_documents_and_edits(spark):
    texts = made_texts()
    got = {r.doc_id: r for r in fingerprints.compare_with_next(made_docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        changed = text[: len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        own, new, other = (fingerprints.fingerprints([t]) for t in (text, changed, after))
        assert (got[i].fingerprint, got[i].edited_fingerprint) == (own.tobytes().hex(), new.tobytes().hex())
        assert got[i].near_edited == pytest.approx(fingerprints.likeness(own, new)[0])
        assert got[i].near_next == pytest.approx(fingerprints.likeness(own, other)[0])


def test_one_document_and_odd_ids(spark):
    one = fingerprints.compare_with_next(made_docs(spark, ["abcdef"])).collect()
    assert [r.near_next for r in one] == [1.0]
    assert one[0].edited_sha256 == hashlib.sha256(b"abcabc").hexdigest()
    assert fingerprints.compare_with_next(made_docs(spark, ["x"]).limit(0)).collect() == []
    rows = [(None, "no id"), (7, "same id"), (7, "same id too"), (8, "other")]
    found = fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.n_chars for r in found) == [5, 5, 7, 11]


def test_equal_passages_share_phrases_at_any_offset():
    rng = np.random.default_rng(1)
    letters = np.array(list("abcdefgh "))
    passage, before, after = ("".join(rng.choice(letters, n)) for n in (3000, 777, 500))
    alone, _ = fingerprints.counted_phrases([passage])
    within, _ = fingerprints.counted_phrases([before + passage + after])
    # Only the phrases at the two ends of the passage, on every level, depend on what stands around it.
    assert len(np.setdiff1d(alone, within)) < 60 < len(np.unique(alone)) / 5
    half = fingerprints.fingerprints([passage, passage[:1500] + "".join(rng.choice(letters, 1500)), before])
    assert fingerprints.likeness(half[:1], half[1:2])[0] == pytest.approx(0.5, abs=0.15)
    assert fingerprints.likeness(half[:1], half[2:])[0] < 0.2
