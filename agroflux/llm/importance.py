"""Resampling of a corpus towards a target, by how likely each would have written a text.

Texts are bags of word n-grams in CRC-32 buckets. A bucket's gain is the log
of its share in the target over its share in the corpus; a document's weight
is the sum of its n-grams' gains, and adding Gumbel noise to the weights
turns a top-k into a draw without replacement by those odds.

No n-gram is ever cut out or hashed by itself. Each text is scanned once,
with the running CRC kept at every word. A CRC is linear over GF(2), so that
of the words from a to b is the one at b, less the one at a moved on by as
many bytes as lie between.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroflux.llm.storage import stored
from agroflux.llm.words import ALNUM_FOLD, text_runs

# monotonically_increasing_id has the partition above this many bits and the row's place in it below.
_PLACE_BITS = 33


def _moves() -> np.ndarray:
    """For each k, what 2**k zero bytes make of a CRC, by the CRC's four bytes."""
    one = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], dtype=np.uint32)
    value = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [one[value & 255] ^ (value >> 8)]
    for _ in range(31):
        tables.append(_moved(tables[-1], tables[-1]))
    return np.array(tables)


def _moved(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_MOVES = _moves()


def move_on(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """The share that a prefix with this CRC has in the CRC of a text that goes on for ``n_bytes``."""
    out = crc.copy()
    for k in range(int(n_bytes.max(initial=0)).bit_length()):
        on = n_bytes >> k & 1 == 1
        out[on] = _moved(out[on], _MOVES[k])
    return out


def ngram_runs(column: pa.Array, widths: range) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: first row, row after the last, each row's words, then the row and CRC of every n-gram.

    Words are runs of ASCII letters and digits (in lower case) and other
    characters beyond ASCII; an n-gram's are joined by one blank.
    """
    for first, end, data, offsets in text_runs(column, ALNUM_FOLD):
        words = data.tobytes().split()
        # The scanned text has a blank before each word; marks are its running CRCs after each.
        marks = np.fromiter(
            accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1
        )
        opened = _moved(marks[:-1], _MOVES[0]) ^ np.uint32(crc32(b" "))
        starts = np.flatnonzero((data != 32) & (np.concatenate([[32], data[:-1]]) == 32))
        row = np.searchsorted(offsets, starts, side="right") - 1
        reach = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
        rows, crcs = [], []
        for n in widths:
            last = np.arange(n - 1, len(words))
            last = last[row[last] == row[last - n + 1]]
            from_word = last - n + 1
            rows.append(row[last])
            crcs.append(marks[last + 1] ^ move_on(opened[from_word], reach[last + 1] - reach[from_word] - 1))
        yield first, end, np.bincount(row, minlength=end - first), np.concatenate(rows), np.concatenate(crcs)


def bucket_counts(texts: DataFrame, text_col: str, widths: range, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; each task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, _, _, crcs in ngram_runs(batch.column(0), widths):
                n += np.bincount(crcs % buckets, minlength=buckets)
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(n[held])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "bucket long, n long")
    found = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, dtype=np.int64)
    total[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of each bucket's share in the target over that in the corpus, in thousandths, each count one higher."""
    n = len(corpus)
    one = (target + 1.0) * (corpus.sum() + n)
    other = (corpus + 1.0) * (target.sum() + n)
    return np.floor(1000 * np.log(one / other)).astype(np.int64)


def _weighed(text: Column, gains: np.ndarray, widths: range) -> Column:
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(column: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), dtype=np.int64)]
        for first, end, n_words, rows, crcs in ngram_runs(column, widths):
            n = end - first
            # Sums of whole numbers below 2**53 are exact in doubles.
            weight = np.bincount(rows, weights=gains[crcs % len(gains)], minlength=n).astype(np.int64)
            parts.append(np.array([n_words, np.bincount(rows, minlength=n), weight]))
        found = np.concatenate(parts, axis=1)
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["n_words", "n_features", "weight"])

    return weigh(text)


def _gumbel(id_col: str, seed: str) -> Column:
    """Gumbel noise in thousandths, drawn by a hash of the id; null without an id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")).cast("binary"), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(draw)))


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    widths: range = range(1, 2),
    buckets: int = 10_000,
    least_words: int = 20,
    percent: int = 10,
    seed: str = "2024",
) -> DataFrame:
    """One row per document: id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with ``least_words`` words are drawn, those
    with the highest scores, ties going to the smaller id; ``rank`` counts
    them from 1 and is null for all others. Null texts and those without
    words have no features and weight 0. A row without an id has no score and
    isn't drawn; repeated rows are drawn each for itself.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    gains = bucket_gains(
        bucket_counts(texts, "_text", widths, buckets), bucket_counts(target, target_col, widths, buckets)
    )
    found = texts.select(id_col, _weighed(F.col("_text"), gains, widths).alias("_found"))
    scored = stored(found.select(id_col, "_found.*", (F.col("_found.weight") + _gumbel(id_col, seed)).alias("score")), "scores")
    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    order = [F.desc("score"), F.asc(id_col)]
    placed = scored.where(fit).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("_place", F.monotonically_increasing_id()), "scores-in-order")
    part = F.shiftright("_place", _PLACE_BITS)
    # One row per partition: how many rows lie before it.
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = accumulate((s["count"] for s in sizes), initial=0)
    starts = docs.sparkSession.createDataFrame(
        [(s["part"], n) for s, n in zip(sizes, before, strict=False)], "_part long, _before long"
    )
    n_drawn = percent * sum(s["count"] for s in sizes) // 100
    ranked = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    rank = F.col("_before") + F.col("_place").bitwiseAND((1 << _PLACE_BITS) - 1) + 1
    ranked = ranked.select(*scored.columns, F.when(rank <= n_drawn, rank).alias("rank"))
    return ranked.unionByName(scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")
