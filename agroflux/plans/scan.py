"""Distributed prefix scans over ordered keys.

A running maximum over a long ordered sequence (one broker partition's
offsets, say) would put the whole sequence in one task if written as a single
window. Here the sequence is cut into blocks of consecutive order values:
each block's maximum is aggregated, an exclusive prefix over the (few) block
maxima gives what precedes each block, and a window within each block
finishes the job. Every task holds one block, whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def exclusive_running_max(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str,
    *,
    block_size: int = DEFAULT_BLOCK,
    distinct_order: bool = False,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows with a smaller ``order``.

    Rows are compared within the same ``keys``; ``order`` must be an integer
    column. Rows without a key or an ``order`` have no place and are left out.
    ``out`` is null for the first row. With ``distinct_order``, rows
    sharing ``keys`` and ``order`` are copies of one row and are kept once
    (only ``keys``, ``order`` and ``value`` are returned); otherwise ``order``
    must be unique within ``keys``.
    """
    block = "_scan_block"
    if distinct_order:
        # Copies are combined map-side before any shuffle: one record copied
        # into a large share of the rows still costs one row per task.
        df = df.groupBy(*keys, order).agg(F.max(value).alias(value))
    # One shuffle clusters rows on (keys, block); the block maxima, the
    # per-block window and the join back all reuse it. A block holds at most
    # ``block_size`` distinct order values.
    blocked = df.withColumn(block, F.floor(F.col(order) / F.lit(block_size)))
    for key in [*keys, block]:
        blocked = blocked.where(F.col(key).isNotNull())
    blocked = blocked.repartition(*[F.col(k) for k in keys], F.col(block))
    # Blocks are put in order by their first row, so that both sides of the join
    # need the same columns and share one scan.
    block_max = blocked.groupBy(*keys, block).agg(F.max(value).alias("_block_max"), F.min(order).alias("_block_first"))
    before = Window.partitionBy(*keys).orderBy("_block_first").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*keys, block, F.max("_block_max").over(before).alias("_before_block"))
    within = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.join(prefix, on=[*keys, block], how="left").withColumn(
        out, F.greatest(F.col("_before_block"), F.max(value).over(within))
    )
    return scanned.drop(block, "_before_block")


def latest_so_far(df: DataFrame, keys: list[str], time: str, values: list[str], *, block_seconds: int = 3600) -> DataFrame:
    """Replace each of ``values`` by its greatest over the rows with the same ``keys`` and no later ``time``.

    With structs that begin with a time this is an as-of join of rows that are
    unioned: each row sees the newest value of every kind, null if there is
    none yet. Rows of equal ``time`` see each other. ``df`` is read twice, so
    it should be a stored table; blocks are ``block_seconds`` long.
    """
    block = "_scan_block"
    blocked = df.withColumn(block, F.floor(F.unix_seconds(time) / block_seconds))
    greatest = blocked.groupBy(*keys, block).agg(*[F.max(v).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    prefix = greatest.select(*keys, block, *[F.max(v).over(before).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy(*keys, block).orderBy(time)
    latest = {v: F.greatest(F.max(v).over(within), F.col(f"_before_{v}")) for v in values}
    return blocked.join(prefix, [*keys, block], "left").withColumns(latest).select(*df.columns)
