"""Bounded samples of labelled rows to fit a classifier on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class, all of a smaller one; null classes are left out.

    Rows are chosen by a hash of their id, so the same table gives the same
    sample however it is stored.
    """
    counts = rows.where(F.col(class_col).isNotNull()).groupBy(class_col).count().collect()
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) / 1_000_000
    chosen = [(F.col(class_col) == row[0]) & (draw < min(1.0, per_class / row[1])) for row in counts]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))
