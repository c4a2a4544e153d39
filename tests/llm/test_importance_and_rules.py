"""Importance resampling and learnt quality rules, against plain statements of what they count."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa

from agroflux.llm.decision_lists import COUNTS, learn_rules, text_counts
from agroflux.llm.importance import importance_sample, ngram_runs
from agroflux.llm.jobs import quality_verdicts

# Made-up texts, odd ones among them.
TEXTS = [
    "The cat, the DOG and the cat", "", None, " ", "é ß 12ab--x", "one", "a\x00b \t c", "x " * 3000, "ÀB" * 40_000,
    "same line here\nsame line here\n\n \nsame line here ", "$$ ** || <a> B&B",
]


def _words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_ngram_checksums_from_prefixes():
    found = Counter()
    for first, _, _, rows, crcs in ngram_runs(pa.array(TEXTS), range(1, 4)):
        found.update(zip((rows + first).tolist(), crcs.tolist(), strict=True))
    expected = Counter(
        (row, crc32(" ".join(words[a : a + n]).encode()))
        for row, words in enumerate(map(_words, TEXTS))
        for n in range(1, 4)
        for a in range(len(words) - n + 1)
    )
    assert found == expected


def test_sample_is_the_highest_scores(spark):
    texts = [*TEXTS, *(f"word{i % 7} about cats {i % 3} " * (3 + i % 9) for i in range(60))]
    # A column named like one that is added, a repeated row and one without an id.
    rows = [*((i, t, 0) for i, t in enumerate(texts)), (None, "no id " * 30, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight int").repartition(5)
    target = spark.createDataFrame([("cats about cats",), (None,), ("word1",)], "text string")
    buckets, s, t = 50, Counter(), Counter()
    for _, text, _ in rows:
        s.update(crc32(w.encode()) % buckets for w in _words(text))
    t.update(crc32(w.encode()) % buckets for w in ["cats", "about", "cats", "word1"])
    odds = (s.total() + buckets) / (t.total() + buckets)
    gains = [math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * odds)) for b in range(buckets)]
    expected, fit = {None: (60, sum(gains[crc32(w.encode()) % buckets] for w in _words("no id " * 30)), None)}, []
    for i, text in enumerate(texts):
        words = _words(text)
        weight = sum(gains[crc32(w.encode()) % buckets] for w in words)
        draw = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(draw)))
        expected[i] = len(words), weight, score
        fit += [(-score, i)] if len(words) >= 20 else []
    drawn = {i: k for k, (_, i) in enumerate(sorted(fit)[: len(fit) * 30 // 100], 1)}
    got = importance_sample(docs, target, buckets=buckets, percent=30, seed="7").collect()
    assert len(got) == len(rows) and len(drawn) > 5
    assert {r.doc_id: (r.n_features, r.weight, r.score) for r in got} == expected
    assert {r.doc_id: r["rank"] for r in got if r["rank"] is not None} == drawn


def test_sample_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sample(empty, empty).count() == 0


def test_text_counts(spark):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, "a b c d e f a b c d e", "a b c d e", "A b c d e a b c d e"]], "text string")
    for r in rows.select("text", text_counts(rows.text).alias("found")).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        times = Counter(tuple(words[a : a + 5]) for a in range(len(words) - 4))
        repeated = {a + k for a in range(len(words) - 4) if times[tuple(words[a : a + 5])] > 1 for k in range(5)}
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "n_capitals": len(re.findall("[A-Z]", text)),
            "n_marks": len(re.findall(r"[!-/:-@\[-`{-~]", text)),
        }
        assert r.found.asDict() == expected and set(expected) == set(COUNTS)


def test_rules_cover_the_rarer_label():
    draw = np.random.default_rng(1)
    rows = {"a": draw.random(3000), "b": draw.random(3000), "noise": draw.random(3000)}
    labels = np.where((rows["a"] > 0.9) | ((rows["b"] < 0.2) & (rows["a"] > 0.5)), 0, 1)
    found = learn_rules(rows, labels)
    rejected = np.zeros(3000, dtype=bool)
    for tests in found.rules:
        rejected |= np.all([t.holds(rows) for t in tests], axis=0)
    assert (found.label, found.default) == (0, 1) and len(found.rules) >= 2
    assert (rejected == (labels == 0)).mean() > 0.99
    assert "noise" not in str(found)
    # Rows that nothing tells apart give no rule.
    assert not learn_rules({"a": np.ones(100)}, np.arange(100) % 3 // 2).rules


def test_learnt_rules_on_unseen_documents(spark, mid_tables):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{mid_tables}/labels.parquet").collect()}
    verdicts = [r for r in quality_verdicts(spark, mid_tables).collect() if r.doc_id in labels]
    unseen = [r for r in verdicts if crc32(str(r.doc_id).encode()) % 5 == 0]
    right = [r.kept == (labels[r.doc_id] == 1) for r in unseen if not r.base_failed]
    assert len(right) > 40 and sum(right) >= 0.95 * len(right)
