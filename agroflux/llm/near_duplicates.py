"""Near-duplicate documents by HyperMinHash, confirmed on their full shingle sets.

A document's distinct word shingles are hashed into 256 buckets, of which
each keeps its smallest hash as a 32-bit register: the number of leading
zeros and 26 mantissa bits. Four registers make a band; documents that share
a band are compared by all their registers, corrected for chance collisions,
and the likely pairs by their full sets. Equal sets are one node throughout,
so exact copies are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroflux.llm.components import connected_components
from agroflux.llm.storage import stored
from agroflux.llm.words import SPACE_FOLD, WordHasher, binary_rows, matrix_of, mixed, word_runs

# In a short text most bands hold a single register. With fewer mantissa bits, ever more unrelated texts would share
# those as the corpus grows.
BUCKETS, BANDS, ROWS_PER_BAND, MANTISSA_BITS = 256, 64, 4, 26
EMPTY = np.uint32(0xFFFFFFFF)
# Sets that fill more buckets (about 120 shingles) use the first half of the bands: near-copies of that size
# share one of those all but surely, while the few shingles of a short text may all lie in the other half.
FILLED = 96
# Two unrelated buckets agree when both the zeros (one time in three) and the mantissa do.
CHANCE = 1 / (3 << MANTISSA_BITS)
# Members that one task compares with one another. A band with more is dealt into blocks of half the
# size, every two of which meet in a task.
BLOCK = 4096
# About as many members of a dealt band are in each of its blocks at first, so that groups reach across them.
LINKING = 64
# Bits of the filters that keep back what has no candidate partner: single bands, and documents in the second read.
FILTER_BITS = 1 << 26


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text; a text of fewer words is one shingle."""
    hasher = WordHasher()
    salts = mixed(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    for first, end, words, bounds in word_runs(column, SPACE_FOLD, hasher):
        whole = max(0, len(words) - width + 1)
        rolled = np.zeros(whole, dtype=np.uint64)
        for k in range(width):
            rolled += words[k : k + whole] * salts[k]
        rolled = mixed(rolled)
        for row in range(first, end):
            a, b = bounds[row - first], bounds[row - first + 1]
            if b - a >= width:
                found = np.sort(rolled[a : b - width + 1])
                yield row, found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                yield row, mixed(np.sum(words[a:b] * salts[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield row, np.zeros(0, dtype=np.uint64)


def registers(hashes: np.ndarray) -> np.ndarray:
    """Zeros and mantissa of the smallest hash in each bucket, which the upper eight bits name."""
    out = np.full(BUCKETS, EMPTY)
    bucket = (hashes >> np.uint64(56)).astype(np.int64)
    at = np.searchsorted(bucket, np.arange(BUCKETS))
    held = at < len(hashes)
    held[held] = bucket[at[held]] == np.flatnonzero(held)
    least = (hashes[at[held]] & np.uint64((1 << 56) - 1)) + np.uint64(1)
    # A float's exponent counts the leading zeros, and its upper mantissa bits follow.
    bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    out[held] = (bits - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint32)
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of each row of ``one`` with each of ``other``, and the number of buckets it rests on."""
    neither = ((one == EMPTY).astype(np.float32) @ (other == EMPTY).astype(np.float32).T).astype(np.int64)
    # Eight buckets are added at once: a byte holds the count of 32.
    equal = (one[:, None] == other[None]).view(np.uint64).sum(axis=-1, dtype=np.uint64)
    same = equal[..., None].view(np.uint8).sum(axis=-1, dtype=np.int64) - neither
    used = BUCKETS - neither
    return (same / np.maximum(used, 1) - CHANCE) / (1 - CHANCE), used


def sampling_error(similarity: float, used: np.ndarray) -> np.ndarray:
    """Four standard deviations of an estimate: about 3 in 100,000 pairs right at the threshold seem less alike than that.

    The registers are a sample without replacement from the union of both
    sets, whose size the number of empty buckets tells; small sets are nearly
    all sampled.
    """
    used = np.maximum(used, 1)
    union = -BUCKETS * np.log1p(-np.minimum(used, BUCKETS - 0.5) / BUCKETS)
    return 4 * np.sqrt(similarity * (1 - similarity) / used * np.clip(1 - (used - 1) / union, 0, 1))


def _sketches(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per input row: the id, the size and a digest of its shingle set, and its registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, kept = [], [], np.full((batch.num_rows, BUCKETS), EMPTY)
            for row, found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                if len(found):
                    kept[row] = registers(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), binary_rows(kept)],
                ["id", "n_shingles", "digest", "registers"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_shingles long, digest binary, registers binary"
    return stored(docs.select(id_col, text_col).mapInArrow(sketch, schema), "sketches")


def _banded(kept: np.ndarray) -> np.ndarray:
    return kept.reshape(-1, BANDS, ROWS_PER_BAND)


def _bit_filter(slots: DataFrame) -> np.ndarray:
    """A bit for each of the slots in the only column: 8 MB, whatever the number of rows."""
    masks = slots.toDF("slot").selectExpr("slot div 32 as at", "shiftleft(1L, cast(slot % 32 as int)) as bit")
    found = masks.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)
    return out


def _passes(bits: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (bits[slot // 32] >> (slot % 32).astype(np.uint32)) & 1 == 1


def _bands(nodes: DataFrame, wanted: np.ndarray | None = None, large: np.ndarray | None = None) -> DataFrame:
    """A key for each band of each node that has a register in it; for large sets, of the first half.

    Given filters of the wanted and the large bands, only the wanted ones,
    with the node's registers and whether the band is a large one.
    """
    kind = nodes.schema["node"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = _banded(matrix_of(batch.column(1), np.uint32, BUCKETS))
            halves = held.copy().view(np.uint64)
            key = mixed(halves[:, :, 1] + mixed(halves[:, :, 0] + mixed(np.arange(BANDS, dtype=np.uint64))))
            used = (held != EMPTY).any(axis=2)
            used[(held != EMPTY).sum(axis=(1, 2)) > FILLED, BANDS // 2 :] = False
            slot = (key % np.uint64(FILTER_BITS)).astype(np.int64)
            if wanted is not None:
                used &= _passes(wanted, slot)
            row, band = np.nonzero(used)
            columns = [pa.array(key[row, band].view(np.int64)), pa.array(band), batch.column(0).take(pa.array(row))]
            if wanted is None:
                yield pa.RecordBatch.from_arrays(columns, ["band", "place", "node"])
                continue
            columns.append(pa.array(_passes(large, slot[row, band])))
            for start in range(0, len(row), BLOCK):
                some = [c.slice(start, BLOCK) for c in columns]
                registers = batch.column(1).take(pa.array(row[start : start + BLOCK]))
                yield pa.RecordBatch.from_arrays([*some, registers], ["band", "place", "node", "large", "registers"])

    schema = f"band long, place long, node {kind}" + ("" if wanted is None else ", large boolean, registers binary")
    return nodes.select("node", "registers").mapInArrow(cut, schema)


def _members(nodes: DataFrame) -> DataFrame:
    """The bands that several nodes share, with their members' registers and the number of blocks they are dealt into.

    Of bands with the very same members, which near-copies share by the dozen,
    the first is enough. A few single bands pass the filter too, and pair
    nothing. ``place`` is the band's number.
    """
    shared = _bands(nodes).groupBy("band").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("place").alias("first"),
        F.bit_xor(F.xxhash64("node")).alias("who"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("who_else"),
    )
    shared = shared.where("n > 1").groupBy("n", "who", "who_else").agg(F.min_by("band", "first").alias("band"))
    shared = stored(shared.select("band", "n"), "shared-bands")
    slot = F.pmod("band", F.lit(FILTER_BITS))
    wanted, large = _bit_filter(shared.select(slot)), _bit_filter(shared.where(F.col("n") > BLOCK).select(slot))
    members = stored(_bands(nodes, wanted, large), "band-members")
    # Only the large bands' members are shuffled to learn their number.
    dealt = members.where("large")
    blocks = dealt.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / (BLOCK // 2)).cast("int").alias("blocks"))
    return members.where("not large").withColumn("blocks", F.lit(1)).unionByName(dealt.join(blocks, "band")).drop("large")


def _dealt(members: DataFrame, further: bool) -> DataFrame:
    """The members by ``task``: each block by itself, or, for ``further`` partners, with every other block of its band."""
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    linking = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks") * (BLOCK // 2 // LINKING)) == 0
    met = every if further else F.when(linking, every).otherwise(F.array(block))
    dealt = members.select("*", F.explode(met).alias("met")).withColumn("block", block if further else F.col("met"))
    pair = F.xxhash64("band", F.least("block", "met"), F.greatest("block", "met"))
    return dealt.withColumn("task", F.when(F.col("blocks") == 1, F.col("band")).otherwise(pair)).drop("met")


def _partners(members: DataFrame, similarity: float, further: bool) -> DataFrame:
    """Likely pairs (a, b) of different components: of each member with two partners, or with its ``further`` ones.

    The two are the likeliest partner and the smallest node of those that
    seem similar enough; the latter is mostly the same for a whole group of
    near-copies, so that few pairs connect it. A row without a pair names a
    ``band`` in which some member has further partners.
    """
    kind = members.schema["node"].dataType.simpleString()
    least = similarity - sampling_error(similarity, np.arange(BUCKETS + 1))
    names = ["a", "b", "band"]

    def pairs(group: pa.Table, kept: np.ndarray, component: np.ndarray) -> Iterator[pa.RecordBatch]:
        nodes = group.column("node").combine_chunks()
        place, blocks, band = (group.column(c)[0].as_py() for c in ("place", "blocks", "band"))
        block = group.column("block").to_numpy()
        crossed = bool((block != block[0]).any())
        bands = _banded(kept)
        rank = np.empty(len(kept), dtype=np.int64)
        rank[pc.sort_indices(nodes).to_numpy()] = np.arange(len(kept))
        # Members of different blocks have yet to meet.
        more = not further and blocks > 1
        for start in range(0, len(kept), 32):
            guess, used = likeness(kept[start : start + 32], kept)
            likely = guess >= least[used]
            likely[np.arange(len(likely)), np.arange(start, start + len(likely))] = False
            if crossed:
                likely &= block[start : start + 32, None] != block
            own = np.flatnonzero(likely.any(axis=1))
            if not len(own):
                continue
            guess, likely = np.where(likely[own], guess[own], -1), likely[own]
            best = guess.argmax(axis=1)
            smallest = np.where(guess >= np.minimum(similarity, guess.max(axis=1, keepdims=True)), rank, len(rank)).argmin(axis=1)
            two = np.zeros_like(likely)
            two[np.arange(len(own)), best] = two[np.arange(len(own)), smallest] = True
            # In a dealt band, the first two were chosen among fewer members.
            rest = likely if further and blocks > 1 else likely & ~two
            more = more or (not further and bool(rest.any()))
            row, b = np.nonzero(rest if further else two)
            a = own[row] + start
            keep = component[a] != component[b]
            if further:
                keep &= a < b
            a, b = a[keep], b[keep]
            # A pair that shares several bands is named in the first of them, where it is sure to meet.
            both = (bands[a] == bands[b]).all(axis=2) & (bands[a] != EMPTY).any(axis=2)
            here = both.argmax(axis=1) == place
            a, b = a[here], b[here]
            if len(a):
                found = [nodes.take(pa.array(x)) for x in (a, b)]
                yield pa.RecordBatch.from_arrays([*found, pa.nulls(len(a), pa.int64())], names)
        if more:
            yield pa.RecordBatch.from_arrays([pa.nulls(1, nodes.type), pa.nulls(1, nodes.type), pa.array([band])], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
            task = table.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist()]
            # The last group may go on in the next batch.
            rest = table.slice(cuts[-1]).combine_chunks().to_batches()[0]
            yield from groups(table, cuts)
        if rest is not None:
            yield from groups(pa.Table.from_batches([rest]), [0, rest.num_rows])

    def groups(table: pa.Table, cuts: list[int]) -> Iterator[pa.RecordBatch]:
        if len(cuts) < 2:
            return
        component = table.column("component").combine_chunks().dictionary_encode()
        component = (component.chunk(0) if isinstance(component, pa.ChunkedArray) else component).indices.to_numpy()
        kept = matrix_of(table.column("registers").combine_chunks(), np.uint32, BUCKETS)
        for a, b in zip(cuts, cuts[1:], strict=False):
            if (component[a:b] != component[a]).any():
                yield from pairs(table.slice(a, b - a), kept[a:b], component[a:b])

    columns = ["task", "band", "place", "blocks", "block", "node", "component", "registers"]
    dealt = _dealt(members, further).select(columns).repartition("task")
    # Both calls must see a band's members in one order, so the node settles ties.
    found = dealt.sortWithinPartitions("task", "registers", "node").mapInArrow(compare, f"a {kind}, b {kind}, band long")
    return stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "band").distinct(), "pairs")


def _full_sets(docs: DataFrame, pairs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Shingle sets of the nodes of the pairs, made from their whole texts."""
    wanted = pairs.select(F.col("a").alias("node")).distinct().union(pairs.select("b").distinct()).distinct()
    bits = _bit_filter(wanted.select(F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))))
    kind = docs.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.filter(pa.array(_passes(bits, batch.column(2).to_numpy())))
            found = [x.tobytes() for _, x in shingle_sets(held.column(1), width)]
            yield pa.RecordBatch.from_arrays([held.column(0), pa.array(found, pa.binary())], ["node", "shingles"])

    slot = F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS))
    sets = docs.where(F.col(id_col).isNotNull()).select(id_col, text_col, slot.alias("slot"))
    # Repeated rows of one id give one set.
    sets = sets.mapInArrow(read, f"node {kind}, shingles binary").join(wanted, "node", "left_semi")
    return sets.groupBy("node").agg(F.max("shingles").alias("shingles"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full sets are at least that similar."""
    kind = pairs.schema["a"].dataType.simpleString()
    hundredths = round(100 * similarity)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= hundredths * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other")
    return joined.mapInArrow(compare, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5, similarity: float = 0.75
) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles have at
    least ``similarity`` in common; the component is the smallest id that a
    document reaches over links, and only that document is kept. Texts
    without words, and rows without an id, are linked with nothing and kept.
    An id names one text; repeated rows are each returned.
    """
    sketches = _sketches(docs, id_col, text_col, width)
    linkable = sketches.where("digest is not null and id is not null")
    nodes = stored(
        linkable.groupBy("digest").agg(F.min("id").alias("node"), F.first("registers").alias("registers")), "nodes"
    )
    members = _members(nodes)

    def links_of(found: DataFrame) -> DataFrame:
        pairs = found.where("a is not null").select("a", "b")
        return stored(_confirmed(pairs, _full_sets(docs, pairs, id_col, text_col, width), similarity), "confirmed")

    # First two partners of each member; then, in bands that hold more, those of what is not yet connected.
    first = _partners(members.withColumn("component", F.col("node")), similarity, further=False)
    links = links_of(first)
    found = stored(connected_components(links), "components")
    unfinished = members.join(first.where("a is null").select("band"), "band", "left_semi")
    grouped = unfinished.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    further = _partners(grouped, similarity, further=True)
    if not further.isEmpty():
        found = stored(connected_components(links.union(links_of(further))), "components")
    component = nodes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return sketches.join(component, "digest", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept"),
    )
