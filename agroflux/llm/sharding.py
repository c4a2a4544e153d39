"""Shards of near-equal size by histogram sort.

Documents are ordered by a 64-bit key whose upper bits hash the text and
whose lower bits hash the id, so equal texts lie side by side and still can
be parted. Finding the shards' boundaries moves no documents: each round
counts the exact bytes between candidate keys in every partition and refines
only the intervals that still need it, until each boundary is within the
tolerance. Then the documents are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroflux.llm.storage import stored

_GROUP_BITS = 24
_LOW, _HIGH = -(2**63), 2**63 - 1
# Candidate keys added in one round, over all intervals that need them.
_PROBES = 4096


def sort_key(text: Column, doc_id: Column) -> Column:
    """Upper 40 bits from the text, lower 24 from the id."""
    mask = (1 << _GROUP_BITS) - 1
    return F.xxhash64(text).bitwiseAND(F.lit(~mask)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(F.lit(mask)))


def _between(lo: int, hi: int, probes: int) -> list[int]:
    """Evenly spaced keys inside (lo, hi), on text boundaries while there is room for them."""
    step = max(1, (hi - lo) // max(2, probes))
    found = range(lo + step, hi, step)
    if step >> _GROUP_BITS:
        return [k >> _GROUP_BITS << _GROUP_BITS for k in found]
    return list(found)


def _histogram(sizes: DataFrame, edges: np.ndarray) -> np.ndarray:
    """Exact rows and bytes in each interval that starts at an edge; one sum per interval reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(edges)), dtype=np.int64)
        for batch in batches:
            at = np.searchsorted(edges, batch.column(0).to_numpy(), side="right") - 1
            np.add.at(total[0], at, 1)
            np.add.at(total[1], at, batch.column(1).to_numpy())
        held = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(total[0][held]), pa.array(total[1][held])], ["cell", "n", "bytes"]
        )

    counted = sizes.mapInArrow(count, "cell long, n long, bytes long")
    out = np.zeros((2, len(edges)), dtype=np.int64)
    for row in counted.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).toLocalIterator():
        out[:, row["cell"]] = row["n"], row["bytes"]
    return out


def find_splitters(
    sizes: DataFrame, n_shards: int, tolerance: float = 0.002, block_bytes: int = 256 << 20
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of small key ranges ("blocks"), the rows in each, and the first block of every shard.

    ``sizes`` has the columns key and bytes. A boundary is final when it is
    within ``tolerance`` of a shard's size, or no key lies nearer. Blocks hold
    at most ``block_bytes`` and a 512th of all bytes, unless one key holds more.
    """
    edges = np.array([_LOW, *_between(_LOW, _HIGH, _PROBES)], dtype=np.int64)
    while True:
        rows, size = _histogram(sizes, edges)
        below = np.concatenate([[0], np.cumsum(size)])
        total = below[-1]
        targets = total * np.arange(1, n_shards) / n_shards
        cell = np.clip(np.searchsorted(below, targets, side="right") - 1, 0, len(edges) - 1)
        off = np.minimum(targets - below[cell], below[cell + 1] - targets)
        wanted = set(cell[off > tolerance * total / n_shards]) | set(
            np.flatnonzero(size > max(1, min(block_bytes, total / 512)))
        )
        ends = [*edges[1:].tolist(), _HIGH]
        wide = [(int(edges[i]), ends[i]) for i in sorted(wanted) if rows[i] > 1 and ends[i] - int(edges[i]) > 1]
        more = [key for lo, hi in wide for key in _between(lo, hi, _PROBES // len(wide))]
        grown = np.union1d(edges, np.array(more, dtype=np.int64))
        if len(grown) == len(edges):
            break
        edges = grown
    nearer_end = below[cell + 1] - targets < targets - below[cell]
    return edges, rows, np.concatenate([[0], np.maximum.accumulate(cell + nearer_end)]).astype(np.int64)


def shard_by_bytes(
    docs: DataFrame,
    n_shards: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_overhead: int = 16,
    tolerance: float = 0.002,
) -> DataFrame:
    """All rows and columns of ``docs`` plus ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes (none for a null text) plus
    ``row_overhead``; shards differ in size by the tolerance, or by one
    document where documents are larger than that. Equal texts share a shard
    unless a boundary has to part them. ``slot`` counts a shard's rows from 0
    without gaps. Null ids and repeated rows are placed like any others; an
    empty table gives an empty result. Columns of ``docs`` with the added
    names are replaced.
    """
    text, doc_id = F.col(text_col), F.col(id_col)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(row_overhead)
    docs = docs.drop(*[c for c in ("size", "shard", "slot") if c not in (id_col, text_col)])
    edges, rows, firsts = find_splitters(
        stored(docs.select(sort_key(text, doc_id).alias("key"), size.alias("bytes")), "shard-sizes"), n_shards, tolerance
    )
    before = np.concatenate([[0], np.cumsum(rows)])

    @F.pandas_udf("block long, shard int, base long")
    def place(keys: pd.Series) -> pd.DataFrame:
        block = np.searchsorted(edges, keys.to_numpy(), side="right") - 1
        shard = np.searchsorted(firsts, block, side="right") - 1
        return pd.DataFrame(
            {"block": block, "shard": shard.astype(np.int32), "base": before[block] - before[firsts[shard]]}
        )

    placed = docs.withColumn("_key", sort_key(text, doc_id)).withColumn("_at", place("_key"))
    inside = F.row_number().over(Window.partitionBy("_at.block").orderBy("_key", id_col))
    return placed.select(
        *docs.columns,
        size.alias("size"),
        F.col("_at.shard").alias("shard"),
        (F.col("_at.base") + inside - 1).alias("slot"),
    )
