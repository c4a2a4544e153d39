"""Benchmark passages in training documents, through a positional inverted index.

The index stores postings of test terms in the training texts: document,
position and the words around it. It holds only terms that are the rarest,
by their count in the whole corpus, of some window of a benchmark item; every
occurrence of a window shows up in that one short list. The lists of the
window's other terms are intersected at their offsets through the words
around the posting, which gives exact phrases, and without regard to order,
which gives near matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agroflux.llm.storage import stored
from agroflux.llm.words import ALNUM_FOLD, WordHasher, binary_rows, matrix_of, word_runs

# Test terms that one pass over the corpus looks for (8 bytes each in every task); more terms take more passes.
TERMS_PER_PASS = 2_000_000


def _around(words: np.ndarray, bounds: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
    """The words within ``reach`` of each position, 0 beyond the text's ends."""
    row = np.searchsorted(bounds, at, side="right") - 1
    near = at[:, None] + np.arange(-reach, reach + 1)
    inside = (near >= bounds[row][:, None]) & (near < bounds[row + 1][:, None])
    return np.where(inside, words[np.clip(near, 0, len(words) - 1)], np.uint64(0))


def _item_terms(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Every word of every item: its place in the item, the item's length and the words around it."""
    id_type = benchmark.schema[item_col].dataType
    schema = T.StructType([T.StructField("item", id_type)]).add("copy", "long").add("term", "long")
    schema = schema.add("at", "integer").add("length", "integer").add("item_around", "binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, end, words, bounds in word_runs(batch.column(2), ALNUM_FOLD, hasher):
                if not len(words):
                    continue
                row = np.repeat(np.arange(end - first), np.diff(bounds))
                every = np.arange(len(words))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + row)),
                        batch.column(1).take(pa.array(first + row)),
                        pa.array(words.view(np.int64)),
                        pa.array((every - bounds[row]).astype(np.int32)),
                        pa.array(np.diff(bounds)[row].astype(np.int32)),
                        binary_rows(_around(words, bounds, every, window - 1)),
                    ],
                    schema.names,
                )

    numbered = benchmark.select(item_col, F.monotonically_increasing_id().alias("copy"), text_col)
    return stored(numbered.mapInArrow(read, schema), "benchmark-terms")


def _passes(terms: DataFrame) -> Iterator[np.ndarray]:
    """The distinct terms in sorted arrays of bounded size."""
    n = max(1, -(-terms.count() // TERMS_PER_PASS))
    for part in range(n):
        held = terms.where(F.pmod(F.xxhash64("term"), F.lit(n)) == part).toArrow().column("term").to_numpy()
        yield np.sort(held.astype(np.int64).view(np.uint64))


def _found(terms: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions of words that are among ``terms``."""
    if not len(terms):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(terms[np.minimum(np.searchsorted(terms, words), len(terms) - 1)] == words)


def _corpus_counts(docs: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """How often each test term occurs in all documents."""
    schema = "term long, n long"

    def pass_over(wanted: np.ndarray) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, n = WordHasher(), np.zeros(len(wanted), dtype=np.int64)
            for batch in batches:
                for _, _, words, _ in word_runs(batch.column(0), ALNUM_FOLD, hasher):
                    n += np.bincount(np.searchsorted(wanted, words[_found(wanted, words)]), minlength=len(wanted))
            held = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(wanted[held].view(np.int64)), pa.array(n[held])], ["term", "n"])

        return docs.select(text_col).mapInArrow(count, schema)

    counts = None
    for wanted in _passes(terms):
        part = pass_over(wanted)
        counts = part if counts is None else counts.union(part)
    return counts.groupBy("term").agg(F.sum("n").alias("n"))


def build_index(docs: DataFrame, terms: DataFrame, *, id_col: str, text_col: str, window: int) -> DataFrame:
    """Postings of ``terms`` in all documents, and one row without a term for each document.

    Columns: row (a number for each input row), the id, n_words, term, pos and
    around, the words within a window of the position.
    """
    schema = T.StructType([T.StructField("row", T.LongType()), docs.schema[id_col]])
    schema = schema.add("n_words", "long").add("term", "long").add("pos", "long").add("around", "binary")
    names = schema.names

    def pass_over(wanted: np.ndarray, with_documents: bool) -> DataFrame:
        def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = WordHasher()
            for batch in batches:
                for first, end, words, bounds in word_runs(batch.column(2), ALNUM_FOLD, hasher):
                    n = end - first
                    if with_documents:
                        none = [pa.nulls(n, kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
                        own = [batch.column(0).slice(first, n), batch.column(1).slice(first, n)]
                        yield pa.RecordBatch.from_arrays([*own, pa.array(np.diff(bounds)), *none], names)
                    at = _found(wanted, words)
                    if len(at):
                        row = np.searchsorted(bounds, at, side="right") - 1
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column(0).take(pa.array(first + row)),
                                pa.nulls(len(at), batch.column(1).type),
                                pa.nulls(len(at), pa.int64()),
                                pa.array(words[at].view(np.int64)),
                                pa.array(at - bounds[row]),
                                binary_rows(_around(words, bounds, at, window - 1)),
                            ],
                            names,
                        )

        return docs.select(F.monotonically_increasing_id(), id_col, text_col).mapInArrow(post, schema)

    index = None
    for number, wanted in enumerate(_passes(terms)):
        part = pass_over(wanted, number == 0)
        index = part if index is None else index.union(part)
    return stored(index, "positional-index")


def _intersect(window: int, near: float):
    """Compare the words around postings with those around the item's term, offset by offset."""
    reach = window - 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                row, item, pos, at, length, around, item_around = part.columns
                text = matrix_of(around, np.uint64, 2 * reach + 1)
                test = matrix_of(item_around, np.uint64, 2 * reach + 1)
                same = (text == test) & (test != 0)
                left = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
                right = np.cumprod(same[:, reach + 1 :], axis=1).sum(axis=1)
                exact = left + right + 1 >= np.minimum(window, length.to_numpy())
                held = ((test[:, :, None] == text[:, None, :]).any(axis=2) & (test != 0)).sum(axis=1)
                share = held / (test != 0).sum(axis=1)
                keep = pa.array(exact | (share >= near))
                pos = pos.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        x.filter(keep)
                        for x in (row, item, pa.array(exact), pa.array(pos - left), pa.array(pos + right + 1), pa.array(share))
                    ],
                    ["row", "item", "exact", "first", "end", "share"],
                )

    return compare


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    near: float = 0.8,
) -> tuple[DataFrame, DataFrame]:
    """All documents with their word counts, and all passages they share with benchmark items.

    Passages have the document's row number, the item, ``exact``, the first
    word, the word after the last and the share of the item's nearby words
    that stand near the posting in any order. An exact passage is a run of at
    least ``window`` words of the item, or the whole of a shorter item; near
    ones reach ``near`` only by their share. Null or empty texts and items
    have no passages; repeated rows and rows without an id are told apart by
    their row number.
    """
    items = _item_terms(benchmark, item_col, item_text_col, window)
    counts = stored(_corpus_counts(docs, text_col, items.select("term").distinct()), "term-counts")
    # Of each window, the rarest term that occurs at all; a window with an absent term occurs nowhere,
    # but may still have near matches, so absent terms are passed over.
    ranked = items.join(counts, "term").withColumn("rarity", F.struct("n", "term", "at"))
    starts = F.sequence(
        F.greatest(F.lit(0), F.col("at") - window + 1),
        F.greatest(F.lit(0), F.least(F.col("at"), F.col("length") - window)),
    )
    rarest = (
        ranked.select("copy", "rarity", F.explode(starts).alias("start"))
        .groupBy("copy", "start")
        .agg(F.min("rarity").alias("rarity"))
        .select("copy", F.col("rarity.at").alias("at"))
        .distinct()
    )
    anchors = stored(items.join(rarest, ["copy", "at"]), "window-terms")
    index = build_index(
        docs, anchors.select("term").distinct(), id_col=id_col, text_col=text_col, window=window
    )
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("item", items.schema["item"].dataType)])
    schema = schema.add("exact", "boolean").add("first", "long").add("end", "long").add("share", "double")
    passages = (
        index.where(F.col("term").isNotNull())
        .join(anchors, "term")
        .select("row", "item", "pos", "at", "length", "around", "item_around")
        .mapInArrow(_intersect(window, near), schema)
    )
    return index.where(F.col("term").isNull()).select("row", id_col, "n_words"), passages


def contamination(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", share: float = 0.05, **options
) -> DataFrame:
    """One row per document: words inside benchmark windows, the items, and whether they make it contaminated.

    ``n_hit`` counts each word once; ``items`` holds the distinct item ids as
    sorted strings; ``n_near`` counts items that only come near. A document is
    contaminated from ``share`` of its words on. Options are those of
    ``find_passages``.
    """
    documents, passages = find_passages(docs, benchmark, id_col=id_col, **options)
    passages = stored(passages, "passages")
    exact = passages.where("exact")
    before = Window.partitionBy("row").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.col("end") - F.greatest("first", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = (
        exact.select("row", "first", "end")
        .distinct()
        .select("row", F.greatest(covered, F.lit(0)).alias("words"))
        .groupBy("row")
        .agg(F.sum("words").alias("n_hit"))
    )
    item = F.coalesce(F.col("item").cast("string"), F.lit(""))
    items = passages.groupBy("row").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), item))).alias("items"),
        F.collect_set(item).alias("_any"),
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        documents.join(hits, "row", "left")
        .join(items, "row", "left")
        .select(
            id_col,
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce(F.size("_any") - F.size("items"), F.lit(0)).cast("long").alias("n_near"),
            ((n_hit > 0) & (n_hit >= F.col("n_words") * share)).alias("contaminated"),
        )
    )
