"""Quality rules that are learnt from labelled documents and read like hand-written ones.

Every text is summed up by a few counts. Sequential covering learns an
ordered list of rules from those of labelled documents: each rule grows by
the threshold that tells the rarer label apart best, is cut back on rows that
it hasn't seen, and takes the rows that it covers out of the search for the
next. The list becomes one conditional expression over the counts' columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroflux.llm.samples import sample_per_class
from agroflux.llm.words import WordHasher, fold, mixed, text_runs

COUNTS = (
    "n_words",
    "word_chars",  # characters within words
    "n_symbols",  # of # * $ % & | < >
    "n_dup_lines",  # lines with a word that equal an earlier one
    "n_repeat_words",  # words within stretches of five that the text has twice or more
    "n_capitals",  # A to Z
    "n_marks",  # ASCII characters in words that are neither letters nor digits
)
_SPACES = fold(False, bytes([*range(9, 14), 32]))
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_IS_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_IS_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
# Bytes that begin a character; blanks are no part of a word.
_IS_CHARACTER = np.array([b != 32 and not 0x80 <= b < 0xC0 for b in range(256)])
_STRETCH = 5


def _repeated(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which words lie in a stretch that its own text has more than once."""
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    n = len(words) - _STRETCH + 1
    if n > 1:
        salts = mixed(np.arange(1, _STRETCH + 1, dtype=np.uint64)) | np.uint64(1)
        rolled = mixed(row[:n].astype(np.uint64))
        for k in range(_STRETCH):
            rolled = rolled + words[k : k + n] * salts[k]
        at = np.flatnonzero(row[:n] == row[_STRETCH - 1 :])
        _, which, times = np.unique(mixed(rolled[at]), return_inverse=True, return_counts=True)
        twice = at[times[which] > 1]
        covered[twice] += 1
        np.subtract.at(covered, np.minimum(twice + _STRETCH, len(words)), 1)
    return np.cumsum(covered[:-1]) > 0


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` for every whole text; null texts are empty."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(column: pa.Array) -> pa.Array:
        hasher, parts = WordHasher(), [np.zeros((len(COUNTS), 0), dtype=np.int64)]
        texts = column.cast(pa.binary())
        for first, end, data, offsets in text_runs(column, _SPACES):
            words, starts = hasher(data)
            row = np.searchsorted(offsets, starts, side="right") - 1
            n = end - first
            characters, symbols, capitals, marks = (
                np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])
                for kind in (_IS_CHARACTER, _IS_SYMBOL, _IS_CAPITAL, _IS_MARK)
            )
            lines = []
            for whole in texts.slice(first, n):
                held = [x for x in (whole.as_py() or b"").split(b"\n") if x.strip()]
                lines.append(len(held) - len(set(held)))
            repeated = np.bincount(row, weights=_repeated(words, row), minlength=n).astype(np.int64)
            n_words = np.bincount(row, minlength=n)
            parts.append(np.array([n_words, characters, symbols, lines, repeated, capitals, marks]))
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], list(COUNTS))

    return count(text)


def measures(counts: str) -> dict[str, Column]:
    """What rules can test, from the struct column ``counts``: shares, so that a text's length matters little."""
    of = {name: F.col(f"{counts}.{name}") for name in COUNTS}
    words, chars = F.greatest(of["n_words"], F.lit(1)), F.greatest(of["word_chars"], F.lit(1))
    return {
        "words": of["n_words"].cast("double"),
        "word_length": of["word_chars"] / words,
        "symbol_share": of["n_symbols"] / chars,
        "mark_share": of["n_marks"] / chars,
        "capital_share": of["n_capitals"] / chars,
        "repeated_share": of["n_repeat_words"] / words,
        "repeated_lines": of["n_dup_lines"] / words,
    }


@dataclass(frozen=True)
class Threshold:
    """A measure that is at least (``above``) or at most the threshold."""

    name: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.name] >= self.threshold if self.above else rows[self.name] <= self.threshold

    def column(self, by_name: dict[str, Column]) -> Column:
        return by_name[self.name] >= self.threshold if self.above else by_name[self.name] <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order, each a list of tests that give ``label`` when all hold; the rest gets ``default``."""

    label: int
    default: int
    rules: list[list[Threshold]] = field(default_factory=list)

    def column(self, by_name: dict[str, Column]) -> Column:
        """The label of a row as one conditional expression."""
        out = None
        for tests in self.rules:
            all_hold = F.lit(True)
            for test in tests:
                all_hold = all_hold & test.column(by_name)
            out = F.when(all_hold, self.label) if out is None else out.when(all_hold, self.label)
        return F.lit(self.default) if out is None else out.otherwise(self.default)

    def __str__(self) -> str:
        lines = [f"{self.label} if {' and '.join(map(str, tests))}" for tests in self.rules]
        return "\n".join([*lines, f"else {self.default}"])


def _covered(rows: dict[str, np.ndarray], tests: list[Threshold], n: int) -> np.ndarray:
    out = np.ones(n, dtype=bool)
    for test in tests:
        out &= test.holds(rows)
    return out


def _grown(rows: dict[str, np.ndarray], wanted: np.ndarray, most_tests: int) -> list[Threshold]:
    """Tests added one by one, each the one that gains most, until only wanted rows are left."""
    tests: list[Threshold] = []
    left = np.ones(len(wanted), dtype=bool)
    while len(tests) < most_tests and (left & ~wanted).any():
        before = np.log2(wanted[left].mean())
        best, best_gain = None, 1e-9
        for name, values in rows.items():
            order = np.argsort(values[left], kind="stable")
            held, hits = values[left][order], wanted[left][order].astype(np.int64)
            # A threshold lies half way between two neighbouring values.
            cut = np.flatnonzero(held[1:] > held[:-1])
            below = np.cumsum(hits)[cut]
            for above, good, all_rows in ((False, below, cut + 1), (True, hits.sum() - below, len(hits) - cut - 1)):
                gain = np.where(good > 0, good * (np.log2(np.maximum(good, 0.5) / all_rows) - before), 0)
                if len(gain) and gain.max() > best_gain:
                    at = cut[gain.argmax()]
                    best, best_gain = Threshold(name, above, float((held[at] + held[at + 1]) / 2)), gain.max()
        if best is None:
            break
        tests.append(best)
        left &= best.holds(rows)
    return tests


def learn_rules(
    rows: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    most_rules: int = 12,
    most_tests: int = 4,
    least_precision: float = 0.95,
    least_rows: int = 5,
) -> DecisionList:
    """Sequential covering of the rarer of the labels 0 and 1.

    A third of the rows only judges rules. A rule that covers fewer than
    ``least_rows`` rows with its label, or is right less often than
    ``least_precision``, ends the list.
    """
    ones = int((labels == 1).sum())
    label = int(2 * ones < len(labels))
    judge = np.random.default_rng(7).random(len(labels)) < 1 / 3
    wanted, open_rows = labels == label, np.ones(len(labels), dtype=bool)
    rules: list[list[Threshold]] = []
    while len(rules) < most_rules and (wanted & open_rows & ~judge).any():
        own, others = open_rows & ~judge, open_rows & judge
        tests = _grown({k: v[own] for k, v in rows.items()}, wanted[own], most_tests)
        # Cut back to the tests that are right most often on unseen rows, the fewest of equally good ones.
        hits = [wanted[_covered(rows, tests[: k + 1], len(labels)) & others] for k in range(len(tests))]
        worth = [hit.mean() if len(hit) else 0.0 for hit in hits]
        tests = tests[: int(np.argmax(worth)) + 1] if tests else []
        hit = _covered(rows, tests, len(labels)) & open_rows
        if not tests or (hit & wanted).sum() < least_rows or (hit & wanted).sum() < least_precision * hit.sum():
            break
        rules.append(tests)
        open_rows &= ~hit
    return DecisionList(label, 1 - label, rules)


def train_decision_list(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_class: int = 4000,
) -> DecisionList:
    """Learn from about ``per_class`` documents of either label, of which only the measures reach the driver.

    Without labelled documents the list has no rule and calls everything good.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_label"))
    chosen = sample_per_class(known, id_col, "_label", per_class)
    counted = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        id_col, "_label", text_counts(F.col(text_col)).alias("_counts")
    )
    by_name = measures("_counts")
    found = counted.select(id_col, "_label", *[c.alias(name) for name, c in by_name.items()]).toArrow()
    found = found.sort_by([(name, "ascending") for name in found.column_names])
    if not found.num_rows:
        return DecisionList(0, 1)
    return learn_rules({name: found.column(name).to_numpy() for name in by_name}, found.column("_label").to_numpy())
