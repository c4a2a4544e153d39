"""Operators over documents, against plain statements of their rules on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from agroflux.llm.decontamination import contamination
from agroflux.llm.fingerprints import build_lexicon, fingerprint, likeness
from agroflux.llm.language_id import predict_language, train_language_model
from agroflux.llm.licenses import TEMPLATES, license_spans
from agroflux.llm.near_duplicates import near_duplicates
from agroflux.llm.quality import quality_score, train_quality_model
from agroflux.llm.sharding import shard_by_bytes

# An id, a text and columns whose names the operators also use inside.
SCHEMA = "doc_id long, text string, node string, row string, size string, term string"


def _words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdeéß", k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    """Made-up texts: originals, copies with a few words changed, and odd ones."""
    draw = random.Random(3)
    out: dict[int | None, str | None] = {}
    for i in range(40):
        words = _words(draw, draw.choice((3, 5, 12, 60, 200))).split()
        out[10 * i] = " ".join(words)
        for k in range(1, draw.choice((1, 2, 5))):
            edited = list(words)
            edited[draw.randrange(len(edited))] = "changed"
            out[10 * i + k] = "  ".join(edited).upper() if k == 1 and "ß" not in words else " ".join(edited)
    out |= {1000: None, 1001: "", 1002: " \n\t", 1003: "x", 1004: "X", 1005: "!!! ???", 1006: _words(draw, 30_000)}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "n", "r", "s", "t") for i, t in texts.items()]
    # The first row twice, and one without an id.
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", "n", "r", "s", "t")], SCHEMA).repartition(3)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets[i] = {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        if row.doc_id is None:
            assert (row.component_id, row.kept) == (None, True)
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (
                len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id
            )
    assert len({g for g in group.values()}) < len(group)


def test_a_large_group_of_near_copies_is_one(spark):
    draw = random.Random(5)
    base = _words(draw, 120).split()
    rows = []
    for i in range(1500):
        edited = list(base)
        edited[draw.randrange(120)] = f"w{i}"
        rows.append((i, " ".join(edited)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("kept").count() == 1


def test_short_near_copies_are_found(spark):
    # Made-up pairs with 3 of 4, 6 of 8 and 9 of 12 shingles in common.
    rows = []
    for i in range(1500):
        common = (3, 6, 9)[i % 3]
        words = [f"s{i}x{k}" for k in range(common // 3 * 4 + 4)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[: common + 4]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_pairs_are_found_among_thousands_with_the_same_frame(spark):
    # Made-up texts: all share a frame, whose hash is in the first band, but only the two of a pair are near-copies.
    frame = " ".join(f"frame55x{k}" for k in range(5))
    rows = []
    for i in range(3000):
        own = " ".join(f"own{i}x{k}" for k in range(10))
        rows += [(i, f"{frame} {own}"), (100_000 - i, f"{frame} {own} end")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: min(i, 100_000 - i) for i, _ in rows}


def test_contamination_matches_every_window(spark, docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {1: texts[1006][5000:5300], 2: "x", 3: None, 4: "", 5: " ".join(texts[0].split()[:30]), 6: "zz zz zz"}
    benchmark = spark.createDataFrame([*items.items(), (5, items[5])], "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items.items():
        words = word.findall(_lower(text))
        size = min(13, len(words))
        for a in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[a : a + size])].add(str(item))
    for row in contamination(docs, benchmark).where("doc_id is not null").collect():
        words, hit, held = word.findall(_lower(texts[row.doc_id])), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if tuple(words[a : a + size]) in windows:
                    hit |= set(range(a, a + size))
                    held |= windows[tuple(words[a : a + size])]
        expected = (len(words), len(hit), sorted(held), bool(hit) and 20 * len(hit) >= len(words))
        assert (row.n_words, row.n_hit, row.items, row.contaminated) == expected


def test_near_matches_are_told_from_exact_ones(spark):
    item = " ".join(f"w{i}" for i in range(20))
    near = item.replace("w9 w10", "w10 w9")
    docs = spark.createDataFrame([(1, item), (2, near), (3, "w1 other words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r.n_near) for r in contamination(docs, benchmark).collect()}
    assert found == {1: (20, 0), 2: (0, 1), 3: (0, 0)}


def test_license_spans(spark):
    rows = {
        1: "Released under the MIT License. Apache-license, mit license",
        2: "the GNU Lesser General Public License; permission is hereby granted, free of charge, to any other"
        " person obtaining a copy of this software and associated documentation files",
        3: "mit licence, apache", 4: None, 5: "", 6: "mit", 7: "mit license mit license", 8: "mit éé license",
    }
    docs = spark.createDataFrame([*rows.items(), (7, rows[7])], "doc_id long, text string")
    found = {r.doc_id: r for r in license_spans(docs).collect()}
    spans = {i: sorted((s.label, s.first, s.end) for s in r.spans) for i, r in found.items()}
    assert spans[1] == [("apache", 5, 7), ("mit", 3, 5), ("mit", 7, 9)]
    assert {s[0] for s in spans[2]} == {"gpl", "lgpl", "mit"}
    assert spans[7] == [("mit", 0, 2), ("mit", 2, 4)]
    assert all(spans[i] == [] for i in (3, 4, 5, 6, 8))
    assert [found[i].n_words for i in (4, 5, 6, 8)] == [0, 0, 1, 3]


def test_notices_count_once_and_in_order(spark):
    mit = next(t.words for t in TEMPLATES if t.label == "mit" and not t.phrase)
    pairs = [w for pair in reversed(list(zip(mit, mit[1:], strict=False))) for w in pair]
    # Made-up wording: a longer notice around a shorter one, word pairs in reverse, and a copy with two words added.
    texts = {1: "Licensed under CC BY-NC 4.0", 2: " ".join(pairs), 3: " ".join([*mit[:8], "two", "more", *mit[8:]])}
    found = license_spans(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: [s.label for s in r.spans] for r in found} == {1: ["cc-by-nc"], 2: [], 3: ["mit"]}


def test_license_scan_runs_no_python(docs, capsys):
    license_spans(docs.sparkSession.range(5).selectExpr("id as doc_id", "'mit license' as text")).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_shards_are_even_whole_and_without_gaps(docs, texts):
    placed = shard_by_bytes(docs, 4).collect()
    assert len(placed) == len(texts) + 2
    size, slots = defaultdict(int), defaultdict(list)
    for row in placed:
        assert row["size"] == len((row.text or "").encode()) + 16
        size[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(row["size"] for row in placed)
    assert max(size.values()) <= sum(size.values()) / 4 + largest


def test_one_text_in_most_rows_is_parted(spark):
    rows = [(i, "the same text" if i % 4 else f"text {i}") for i in range(4000)]
    placed = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8)
    sizes = [r["sum(size)"] for r in placed.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) <= 1.01 * min(sizes)


def test_fingerprints(docs, spark):
    lexicon = build_lexicon(docs)
    marked = docs.select("doc_id", "text", fingerprint(lexicon, docs.text).alias("mark")).collect()
    by_text = defaultdict(set)
    for row in marked:
        by_text[row.text or ""].add(row.mark)
    assert all(len(marks) == 1 for marks in by_text.values())
    draw = random.Random(1)
    base, other = ([f"t{draw.randrange(10**6)}" for _ in range(300)] for _ in range(2))
    edited = base[:225] + other[:75]
    pair = spark.createDataFrame([[" ".join(x) for x in (base, edited, other)]], "a string, b string, c string")
    marks = pair.select(*[fingerprint(np.ones(1 << 18, dtype=bool), pair[c]).alias(c) for c in "abc"])
    near, far = marks.select(likeness(marks.a, marks.b), likeness(marks.a, marks.c)).first()
    assert near > 0.45 and far < 0.2


@pytest.fixture(scope="module")
def stored_docs(spark, mid_tables):
    return spark.read.parquet(f"{mid_tables}/documents.parquet")


def test_language_on_unseen_documents(spark, stored_docs):
    model = train_language_model(stored_docs.where("doc_id % 4 != 0"))
    unseen = stored_docs.where("doc_id % 4 = 0 and lang is not null")
    found = unseen.select("lang", predict_language(model, unseen.text).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",)], "text string")
    assert {tuple(r[0]) for r in odd.select(predict_language(model, odd.text)).collect()} == {("und", 0.0)}


def test_quality_on_unseen_documents(spark, stored_docs, mid_tables):
    labels = spark.read.parquet(f"{mid_tables}/labels.parquet").where("quality is not null")
    model = train_quality_model(stored_docs, labels.where("doc_id % 4 != 0"))
    unseen = stored_docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    found = unseen.select("quality", quality_score(model, unseen.text).alias("score")).collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in found) >= 0.95 * len(found)
    odd = spark.createDataFrame([(None,), ("",)], "text string")
    scores = {r[0] for r in odd.select(quality_score(model, odd.text)).collect()}
    assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert near_duplicates(docs).count() == 0
    assert license_spans(docs).count() == 0
    assert shard_by_bytes(docs, 3).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, items).count() == 0
    assert contamination(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), items).first().n_hit == 0
    one = spark.createDataFrame([("a",)], "text string")
    assert one.select(fingerprint(build_lexicon(docs), one.text)).count() == 1
    assert one.select(predict_language(train_language_model(docs), one.text)["lang"]).first()[0] == "und"
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert 0 <= one.select(quality_score(train_quality_model(docs, labels), one.text)).first()[0] <= 1
