"""Stream sinks with restartable, exactly-once effects.

Three kinds of sink are used:

* Spark's file sink, for append-only results: its batch log makes each
  micro-batch's files visible exactly once, whatever is retried.
* ``foreachBatch`` writers that overwrite one folder per batch id, so a
  replayed batch rewrites its own output and nothing else.
* ``insert_absent``, ``merge_earliest`` and ``keep_latest``: write only what
  the stored table lacks, so a replayed batch, a restart or a replayed record
  changes nothing.

Every sink keeps its checkpoint in a fixed folder beside its table, named
after the table with the suffix ``_chk``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

CHECKPOINT_SUFFIX = "_chk"
# Beside a merge table: rows that are about to replace some of its folders.
STAGED_SUFFIX = "_staged"


def table_location(base: str, table: str) -> tuple[str, str]:
    """``(<base>/<table>, <base>/<table>_chk)``: a table and its checkpoint folder."""
    root = base.rstrip("/")
    return f"{root}/{table}", f"{root}/{table}{CHECKPOINT_SUFFIX}"


# Keeps state on the executors' disks, for streams whose state outgrows their memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None, on_disk: bool = False) -> Iterator[None]:
    """Start a query with ``partitions`` shuffle (and state) partitions, and its state in memory or on disk.

    A stateful query fixes its state partition count in its checkpoint when it
    first starts; the session's settings are restored once the query has started.
    """
    wanted = {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
    if on_disk:
        wanted["spark.sql.streaming.stateStore.providerClass"] = DISK_STATE
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _trigger_args(trigger: str | dict | None) -> dict:
    if trigger is None:
        return {}
    if isinstance(trigger, dict):
        return trigger
    if trigger == "available_now":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def stream_sink(
    df: DataFrame,
    *,
    fmt: str = "console",
    output_mode: str = "append",
    trigger: str | dict | None = None,
    path: str | None = None,
    checkpoint: str | None = None,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    state_partitions: int | None = None,
    state_on_disk: bool = False,
) -> StreamingQuery:
    """Start writing a result stream to a sink.

    ``fmt`` is any streaming sink format (``console``, ``parquet``, ``kafka``,
    ``memory``, ``delta`` where installed); ``trigger`` is ``None`` (default
    micro-batches), ``"available_now"``, ``"once"``, an interval such as
    ``"10 seconds"``, or keyword arguments for ``DataStreamWriter.trigger``.
    ``state_partitions`` sets the shuffle and state partitions of a query
    started for the first time (the checkpoint keeps them afterwards), and
    ``state_on_disk`` keeps state that may outgrow the executors' memory.
    """
    writer = df.writeStream.format(fmt).outputMode(output_mode)
    if trigger is not None:
        writer = writer.trigger(**_trigger_args(trigger))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    with _state_settings(df.sparkSession, state_partitions, state_on_disk):
        return writer.start(path) if path else writer.start()


def await_queries(queries: Iterable[StreamingQuery], timeout: float | None = None) -> None:
    """Block until every query in the list has stopped, or until ``timeout`` seconds are over.

    A failure of any of them is raised at once, while others still run.
    """
    queries, end = list(queries), None if timeout is None else time.monotonic() + timeout
    while True:
        # Asked before the errors, so that a query failing in between is seen.
        running = [q for q in queries if q.isActive]
        for q in queries:
            err = q.exception()
            if err is not None:
                raise err
        if not running or (end is not None and time.monotonic() >= end):
            return
        # Wait a little on one that runs; the others are looked at in between.
        running[0].awaitTermination(0.2 if end is None else max(0.01, min(0.2, end - time.monotonic())))


def run_together(starting: Iterable[StreamingQuery]) -> None:
    """Start and await queries that make up one job: if one fails, the others are stopped and its failure is raised."""
    queries: list[StreamingQuery] = []
    try:
        for q in starting:
            queries.append(q)
        await_queries(queries)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def foreach_batch_sink(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    *,
    checkpoint: str,
    trigger: str | dict | None = None,
    output_mode: str = "append",
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` on each micro-batch, with a fixed checkpoint.

    ``fn`` must be idempotent per batch id: after a failure Spark replays the
    last uncommitted batch with the same id and the same rows.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if trigger is not None:
        writer = writer.trigger(**_trigger_args(trigger))
    if query_name:
        writer = writer.queryName(query_name)
    with _state_settings(df.sparkSession, state_partitions):
        return writer.start()


def overwrite_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's output in ``<path>/batch_id=<id>``, replacing any earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stored_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows stored at ``path``; none if nothing has been written yet."""
    found = spark.createDataFrame([], schema)
    return found if _stored(spark, path) is None else spark.read.schema(schema).parquet(path)


def insert_absent(
    rows: DataFrame,
    path: str,
    key: list[str],
    *,
    partition_by: list[str] | None = None,
    prune_on: str | None = None,
) -> None:
    """Append the rows whose ``key`` is not stored at ``path`` yet.

    ``rows`` may hold several rows per key (a sensor placed in two zones);
    they are inserted together or not at all. With ``prune_on`` (a partition
    column that is a function of the key's record, such as its date), only the
    stored partitions holding the batch's values are read; otherwise the
    stored key columns are read whole. Spark picks the anti-join strategy
    from the measured sizes; the stored side is only the distinct keys.
    """
    spark = rows.sparkSession
    stored = _stored(spark, path)
    fresh = rows
    if stored is not None:
        existing = stored
        if prune_on:
            values = [r[0] for r in rows.select(prune_on).distinct().collect()]
            existing = existing.where(F.col(prune_on).isin(values))
        existing = existing.select(*key).distinct()
        fresh = rows.join(existing, on=key, how="left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _in_folders(partition_by: list[str], folders: list[tuple]) -> Column:
    """Whether a row belongs to one of the partition folders, named by their columns' values."""
    each = (reduce(and_, (F.col(c) == v for c, v in zip(partition_by, f, strict=True))) for f in folders)
    return reduce(or_, each, F.lit(False))


def _finish_swap(spark: SparkSession, path: str, partition_by: list[str]) -> None:
    """Put the staged rows in place of the folders that they are meant for, if any are staged.

    The list of folders is written after the rows and emptied after the swap,
    so a swap that was stopped anywhere is done again from the same rows.
    """
    listed = _stored(spark, f"{path}{STAGED_SUFFIX}/folders")
    folders = [tuple(r) for r in listed.select(*partition_by).collect()] if listed is not None else []
    if not folders:
        return
    rows = spark.read.parquet(f"{path}{STAGED_SUFFIX}/rows")
    swap = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    swap.partitionBy(*partition_by).parquet(path)
    # A folder whose rows have all moved gets none in the swap; it is overwritten with no rows.
    filled = {tuple(r) for r in rows.select(*partition_by).distinct().collect()}
    for folder in set(folders) - filled:
        place = "/".join(f"{c}={v}" for c, v in zip(partition_by, folder, strict=True))
        rows.drop(*partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{place}")
    spark.createDataFrame([], listed.schema).write.mode("overwrite").parquet(f"{path}{STAGED_SUFFIX}/folders")


def merge_earliest(rows: DataFrame, path: str, key: str, time_col: str, partition_by: list[str], lookup: str) -> None:
    """Keep, per ``key``, the rows of its copy with the earliest ``time_col`` at ``path``.

    ``rows`` hold one copy per key (several rows per key are allowed, such as
    one per zone, all in one partition folder). ``lookup`` is the partition
    column that all copies of a key share: only its folders with the batch's
    values are searched for stored keys, however large the table is.

    Absent keys are appended. A key stored from a later copy is replaced: the
    folders that hold the old or the new rows are written anew beside the
    table (suffix ``_staged``), listed, and then swapped in. A stop at any
    point loses and repeats nothing: before the list is written, the table is
    as it was; after that, the next call finishes the swap first.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    _finish_swap(spark, path, partition_by)
    stored = _stored(spark, path)
    if stored is None:
        rows.write.mode("append").partitionBy(*partition_by).parquet(path)
        return
    values = [r[0] for r in rows.select(lookup).distinct().collect()]
    stored = stored.where(F.col(lookup).isin(values))
    known = stored.groupBy(key).agg(F.min(time_col).alias("_stored_time"), F.min(F.struct(*partition_by)).alias("_folder"))
    # Checkpointed, as the files it was joined from may be replaced below.
    flagged = rows.join(known, on=key, how="left").checkpoint()
    fresh = flagged.where(F.col("_stored_time").isNull()).drop("_stored_time", "_folder")
    better = flagged.where(F.col(time_col) < F.col("_stored_time"))
    moved = better.select("_folder.*").union(better.select(*partition_by)).distinct()
    folders = [tuple(r) for r in moved.collect()]
    if folders:
        touched = _in_folders(partition_by, folders)
        kept = stored.where(touched).join(better.select(key).distinct(), on=key, how="left_anti")
        replaced = kept.unionByName(better.drop("_stored_time", "_folder")).unionByName(fresh.where(touched))
        replaced.write.mode("overwrite").parquet(f"{path}{STAGED_SUFFIX}/rows")
        listed = spark.createDataFrame(folders, moved.schema)
        listed.coalesce(1).write.mode("overwrite").parquet(f"{path}{STAGED_SUFFIX}/folders")
        _finish_swap(spark, path, partition_by)
        fresh = fresh.where(~touched)
    fresh.write.mode("append").partitionBy(*partition_by).parquet(path)


def keep_latest(rows: DataFrame, path: str, keys: list[str], order: list[str], batch_id: int) -> None:
    """Update a stored table of the latest row per key, by the greatest values of ``order``.

    The table has one row per key at most, so it stays small. Batches write to
    two folders in turn: whenever a write stops, the other holds all that was
    stored before, and older rows never win, so replays change nothing.
    """
    stored = _stored(rows.sparkSession, path)
    known = rows if stored is None else rows.unionByName(stored.select(*rows.columns))
    latest = latest_rows(known, keys, order).coalesce(1)
    # The folder to be replaced may be among those read.
    latest.checkpoint().write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")


def latest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row with the greatest values of ``order``."""
    rest = [c for c in rows.columns if c not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*rows.columns)
