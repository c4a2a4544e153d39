"""I-Match fingerprints: hashes of the telling words that random parts of a lexicon leave.

The lexicon keeps terms within a band of inverse document frequency, counted
over all documents. Each of several random subsets of it leaves a few terms
of a document, whose sorted hashes are hashed again. Subsets come in sizes
that halve from level to level; a document uses the level that leaves it
about one term, and the next, so that its length matters little. An edit
changes only those hashes whose few terms it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroflux.llm.words import ALNUM_FOLD, WordHasher, mixed, word_runs

# Counters of document frequency; terms that share one count together.
SLOTS = 1 << 18
SUBSETS = 32
_SALTS = mixed(np.arange(1, SUBSETS + 1, dtype=np.uint64)) | np.uint64(1)
_ABSENT = b"0000"


def _terms(column: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """Sorted distinct terms of every text."""
    for first, end, words, bounds in word_runs(column, ALNUM_FOLD, hasher):
        for row in range(end - first):
            found = np.sort(words[bounds[row] : bounds[row + 1]])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def build_lexicon(
    docs: DataFrame, *, text_col: str = "text", least_share: float = 0.0002, most_share: float = 0.02
) -> np.ndarray:
    """Which slots hold terms that between ``least_share`` and ``most_share`` of all documents use."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, n, rows = WordHasher(), np.zeros(SLOTS + 1, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            slots = [terms >> np.uint64(64 - 18) for terms in _terms(batch.column(0), hasher)]
            n += np.bincount(np.concatenate(slots).astype(np.int64), minlength=SLOTS + 1)
        # The last counter holds the number of documents.
        n[SLOTS] = rows
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(n[held])], ["slot", "n"])

    counts = docs.select(text_col).mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SLOTS + 1, dtype=np.int64)
    total[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    return (total[:SLOTS] >= least_share * total[SLOTS]) & (total[:SLOTS] <= most_share * total[SLOTS])


def _hashes(terms: np.ndarray, level: int) -> bytes:
    """Four hex digits for each subset of a level."""
    drawn = terms * _SALTS[:, None]
    left = drawn >> np.uint64(64 - level) == 0 if level else np.ones(drawn.shape, dtype=bool)
    both = mixed(np.where(left, mixed(terms), np.uint64(0)).sum(axis=1, dtype=np.uint64))
    short = np.where(left.any(axis=1), (both >> np.uint64(48)) | np.uint64(1), np.uint64(0))
    return short.astype(">u2").tobytes().hex().encode()


def fingerprint(lexicon: np.ndarray, text: Column) -> Column:
    """A text's fingerprint: its level in two hex digits, then the subsets' hashes of that level and the next.

    Equal texts have equal fingerprints. A text without a term in the lexicon
    is taken by all its terms; null and empty texts, and those without words,
    share one fingerprint.
    """

    @F.arrow_udf("string")
    def compute(column: pa.Array) -> pa.Array:
        out = []
        for terms in _terms(column, WordHasher()):
            kept = terms[lexicon[(terms >> np.uint64(64 - 18)).astype(np.int64)]]
            kept = kept if len(kept) else terms
            level = len(kept).bit_length()
            out.append(b"%02x" % level + _hashes(kept, level) + _hashes(kept, level + 1))
        return pa.array(out, pa.binary()).cast(pa.string())

    return compute(text)


def likeness(one: Column, other: Column) -> Column:
    """About the share of terms that two texts have in common (0 to 1), from their fingerprints.

    It rests on the subsets of a level that both have; texts whose numbers of
    terms differ more than fourfold share none and are unlike.
    """

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left.cast(pa.binary()).to_pylist(), right.cast(pa.binary()).to_pylist(), strict=True):
            if a is None or b is None:
                out.append(None)
                continue
            if a == b:
                out.append(1.0)
                continue
            level = max(int(a[:2], 16), int(b[:2], 16))
            parts = []
            for x in (a, b):
                start = 2 + 4 * SUBSETS * (level - int(x[:2], 16))
                parts.append(np.frombuffer(x[start : start + 4 * SUBSETS], dtype="S4"))
            if len(parts[0]) != len(parts[1]):
                out.append(0.0)
                continue
            same = (parts[0] == parts[1]) & (parts[0] != _ABSENT)
            used = (parts[0] != _ABSENT) | (parts[1] != _ABSENT)
            agreed = same.sum() / max(1, used.sum())
            out.append(2 * agreed / (1 + agreed))
        return pa.array(out, pa.float64())

    return compare(one, other)
