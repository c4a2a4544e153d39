"""The cheapest edits that turn broken conversations into proper ones.

A proper conversation has an optional system turn and then user and assistant
turns by turns. A conversation's turns, reduced to role and fault, make its
signature. Equal ends of signatures are one node of an automaton, for which
the least cost and the first edit are found once for each state of the
grammar, however many conversations end that way: signatures sorted from
their ends let a task build and drop the nodes as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroflux.llm.storage import stored

# A signature's letters by role: system, user, assistant, any other.
SOUND, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "1234", "5678"
# For the search, blank and duplicate turns are alike: they must go.
GONE = "x"
KEEP, REROLE, DELETE, INSERT = "KRDI"
# Costs of the edits; a truncated turn that stays costs one more.
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# States of the grammar: at the start, after the system turn, after a user's, after an assistant's.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# The only turn that can be made or inserted in each state, and where it leads.
NEXT = ((AFTER_USER, "user"), (AFTER_USER, "user"), (AFTER_ASSISTANT, "assistant"), (AFTER_USER, "user"))
_KEPT = {
    "s": {START: AFTER_SYSTEM},
    "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER},
    "a": {AFTER_USER: AFTER_ASSISTANT},
}
# Turns whose numbers are together in one row while signatures are put together.
SEGMENT_BITS = 14

Node = list[tuple[float, str]]


def _with_inserts(node: Node) -> Node:
    """Each state's cheapest edit, inserts included. Of equally cheap edits the letter decides, as each leads to one state."""
    for _ in range(2):  # at most two inserts follow one another
        node = [min(own, (node[to][0] + COSTS[INSERT], INSERT)) for own, (to, _) in zip(node, NEXT, strict=True)]
    return node


END = _with_inserts([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])


def node_before(letter: str, after: Node) -> Node:
    """Cost to go and first edit, by state, of an end that begins with this turn, from those of the end after it."""
    extra = TRUNCATED_COST if letter.isupper() else 0
    kept = _KEPT.get(letter.lower(), {})
    node = []
    for state, (made, _) in enumerate(NEXT):
        edits = [(COSTS[DELETE] + after[state][0], DELETE)]
        if letter != GONE:
            edits.append((COSTS[REROLE] + extra + after[made][0], REROLE))
            if state in kept:
                edits.append((COSTS[KEEP] + extra + after[kept[state]][0], KEEP))
        node.append(min(edits))
    return _with_inserts(node)


def edits_along(signature: str, nodes: list[Node]) -> str:
    """The cheapest edits' letters in order; nodes[k] is that of the last k turns."""
    state, left, audit = START, len(signature), []
    while edit := nodes[left][state][1]:
        audit.append(edit)
        if edit == KEEP:
            state = _KEPT[signature[-left].lower()][state]
        elif edit != DELETE:
            state = NEXT[state][0]
        left -= edit != INSERT
    return "".join(audit)


def _solved(signatures: DataFrame) -> DataFrame:
    """``cost`` and ``audit`` of every distinct ``signature``."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, before = [END], ""
        for batch in batches:
            costs, audits = [], []
            for signature in batch.column(0).to_pylist():
                # Nodes of the end that this signature shares with the one before it stay.
                shared = 0
                for one, other in zip(reversed(signature), reversed(before), strict=False):
                    if one != other:
                        break
                    shared += 1
                del path[shared + 1 :]
                for letter in reversed(signature[: len(signature) - shared]):
                    path.append(node_before(letter, path[-1]))
                costs.append(int(path[-1][START][0]))
                audits.append(edits_along(signature, path))
                before = signature
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["signature", "cost", "audit"]
            )

    ends = F.reverse("signature")
    dealt = signatures.distinct().repartitionByRange(ends).sortWithinPartitions(ends)
    return dealt.mapInArrow(solve, "signature string, cost long, audit string")


def _letter(kinds: Column) -> Column:
    """The letter for the turn's role, of the four of a kind."""
    found = F.position(F.rpad(F.substring("role", 1, 1), 1, "?"), F.lit(SOUND[:3]))
    return F.substring(kinds, F.when(found == 0, len(SOUND)).otherwise(found), F.lit(1))


def _number_of(letters: str) -> Column:
    return (F.length("signature") - F.length(F.translate("signature", letters, ""))).cast("long")


def _out_of_order() -> Column:
    """Neighbouring turns that no proper conversation has."""
    roles = F.translate("signature", SOUND + TRUNCATED + BLANK + DUPLICATE, SOUND * 4)
    pairs = F.greatest(F.length("signature") - 1, F.lit(0))
    for pair in ("su", "ua", "au"):
        pairs = pairs - (F.length(roles) - F.length(F.replace(roles, F.lit(pair), F.lit(pair[0]))))
    return pairs.cast("long")


def _edited(plans: DataFrame) -> DataFrame:
    """For every turn of the repaired conversations: its place, its old row unless inserted, its role unless kept."""

    def follow(conversation: object, signature: str, audit: str, parts: list[dict]) -> Iterator[tuple]:
        rows = (part["first_row"] + k for part in parts for k in range(len(part["letters"])))
        turns, state, place = zip(signature, rows, strict=True), START, 0
        for edit in audit:
            letter, row = (None, None) if edit == INSERT else next(turns)
            if edit == DELETE:
                continue
            to, role = (_KEPT[letter.lower()][state], None) if edit == KEEP else NEXT[state]
            yield conversation, place, row, role
            state, place = to, place + 1

    kind = plans.schema["conversation"].dataType.simpleString()
    schema = f"conversation {kind}, place long, row long, role string"

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string()]
            turns = (turn for plan in zip(*(c.to_pylist() for c in batch.columns), strict=True) for turn in follow(*plan))
            while some := list(islice(turns, 1 << 15)):
                columns = [pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["conversation", "place", "row", "role"])

    return plans.select("conversation", "signature", "audit", "parts").mapInArrow(edit, schema)


def repair_conversations(
    turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns of the repaired ones.

    The report has the id, ``gaps`` (missing turn numbers between the least
    and the greatest), how many turns are ``blank``, ``duplicate`` (an earlier
    turn has the same role and text) or ``truncated`` (without a closing
    mark), each counted for its first fault, ``illegal`` (neighbouring roles
    out of order), ``cost`` and ``audit``: the letters of the cheapest edits,
    of which the least in ASCII order is taken. The repaired turns have the
    id, ``place``, role and text.

    Turns are read in order of their number, those without one first; turns
    with the same number in an order that depends on role and text alone.
    Null roles and texts are empty. Turns without a conversation id are left
    out, and columns besides the four are ignored.
    """
    held = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))],
    )
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    order = ["conversation", "turn", "role", "content"]
    # Ranges of turns, not of conversations, so that a very long one is dealt to many tasks.
    placed = held.withColumn("content", content).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("row", F.monotonically_increasing_id()), "turns-in-order")

    firsts = placed.groupBy("conversation", "content").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    kinds = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    # Only two letters of each turn go into the join, not its text.
    choices = placed.select("conversation", "row", _letter(kinds).alias("own"), _letter(F.lit(DUPLICATE)).alias("copied"))
    repeats = F.col("first").isNull() & ~F.col("own").isin(*BLANK)
    lettered = choices.join(firsts, "row", "left").select(
        "conversation", "row", F.when(repeats, F.col("copied")).otherwise(F.col("own")).alias("letter")
    )
    parts = lettered.groupBy("conversation", F.shiftright("row", SEGMENT_BITS).alias("segment")).agg(
        F.min("row").alias("first_row"), F.array_sort(F.collect_list(F.struct("row", "letter"))).alias("found")
    )
    part = F.struct("first_row", F.array_join(F.col("found.letter"), "").alias("letters"))
    signed = parts.groupBy("conversation").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    signed = signed.withColumn("signature", F.array_join(F.col("parts.letters"), ""))
    signed = stored(
        signed.withColumn("search", F.translate("signature", BLANK + DUPLICATE, GONE * 8)), "conversation-signatures"
    )
    solved = _solved(signed.select("search"))
    plans = stored(signed.join(solved, signed["search"] == solved["signature"]).drop(solved["signature"]), "repair-plans")

    numbers = placed.groupBy("conversation", "turn").agg(F.lit(1)).groupBy("conversation")
    gaps = numbers.agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    report = plans.join(gaps, "conversation").select(
        F.col("conversation").alias(id_col),
        "gaps",
        _number_of(BLANK).alias("blank"),
        _number_of(DUPLICATE).alias("duplicate"),
        _number_of(TRUNCATED).alias("truncated"),
        _out_of_order().alias("illegal"),
        "cost",
        "audit",
    )
    edited = stored(_edited(plans), "edited-turns")
    old = placed.select("row", F.col("role").alias("old_role"), "text")
    kept = edited.where("row is not null").join(old, "row")
    kept = kept.select("conversation", "place", F.coalesce("role", "old_role").alias("role"), "text")
    inserted = edited.where("row is null").select("conversation", "place", "role", F.lit("").alias("text"))
    repaired = kept.union(inserted).toDF(id_col, "place", role_col, text_col)
    return report, repaired
