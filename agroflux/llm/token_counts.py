"""Token counts of documents in flat token files, by scanning for separators.

A token file holds nothing but the ids of one document after another, each
followed by an end-of-document id; there is no index. Files are read in
blocks, each by one task, which finds all separators in it at once. A prefix
scan over one small row per block then tells every block where its first
document began and how many came before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agroflux.llm.storage import stored

BLOCK_TOKENS = 4 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def document_lengths(
    spark: SparkSession, folder: str, separator: int, *, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document of all token files in ``folder``.

    Columns: path, document (its number in the file, from 0), start (its first
    token's place in the file) and n_tokens, without the separator. Ids are
    little-endian and ``id_bytes`` wide. Two separators in a row hold an empty
    document, ids after the last separator are a document too, and an empty
    file has none. A file that ends within an id is refused.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    block_bytes = block_tokens * id_bytes
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))).alias("at"))
    kind = np.dtype(f"<u{id_bytes}")
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % id_bytes:
                    raise ValueError(f"{row['path']} ends within a token id")
                store, path = open_store(row["path"])
                with store.open_input_file(path) as file:
                    data = file.read_at(min(block_bytes, row["length"] - row["at"]), row["at"])
                ids = np.frombuffer(data, dtype=kind)
                first = row["at"] // id_bytes
                ends = np.flatnonzero(ids == separator) + first
                if first + len(ids) == row["length"] // id_bytes and ids[-1] != separator:
                    ends = np.append(ends, first + len(ids))
                # Where the first one starts, only the blocks before can tell.
                starts = [None, *(ends[:-1] + 1).tolist()][: len(ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["path"]]),
                        pa.array([first]),
                        pa.array([len(ends)]),
                        pa.array([int(ends[-1]) if len(ends) else None], pa.int64()),
                        pa.array([[{"start": a, "end": b} for a, b in zip(starts, ends.tolist(), strict=True)]], spans),
                    ],
                    ["path", "block", "n", "last", "spans"],
                )

    tasks = max(1, blocks.count() // 4)
    scanned = stored(
        blocks.repartition(tasks, "path", "at").mapInArrow(scan, "path string, block long, n long, last long, spans array<struct<start: long, end: long>>"),
        "separators",
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
    )
    start = F.coalesce("span.start", "open")
    return (
        scanned.join(carried, ["path", "block"])
        .select("path", "documents", "open", F.posexplode("spans").alias("at", "span"))
        .select(
            "path",
            (F.col("documents") + F.col("at")).alias("document"),
            start.alias("start"),
            (F.col("span.end") - start).alias("n_tokens"),
        )
    )
