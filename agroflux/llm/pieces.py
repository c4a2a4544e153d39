"""SentencePiece encoding and decoding by a weighted finite-state transducer.

Blanks are marked as the model's normaliser does (a model with more rules is
refused); its pieces and the byte fallback are compiled into arcs from text to
piece ids. An input's encoding is the cheapest path through
it in the tropical semiring. For a pair-merging model, paths cost nothing
where every two neighbouring pieces stay apart when merged on their own, and
are barred elsewhere; exactly one path is left, the one that merging gives.
"""

from __future__ import annotations

import re
import string
from array import array
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# Encoded words that a task remembers.
REMEMBERED = 200_000


def check_model(model: object) -> None:
    """Refuse a model whose normaliser does more than mark blanks, or whose scores aren't merge ranks.

    The transducer has no arcs for other normaliser rules or for unigram
    weights, and would give such a model wrong ids.
    """
    characters = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x10000)])) + "  a  "
    if model.normalize(characters) != SPACE + characters.replace(" ", SPACE):
        raise ValueError("the model's normaliser rewrites characters or blanks, which is not supported")
    ids = range(model.vocab_size())
    if any(model.get_score(i) % 1 for i in ids):
        raise ValueError("the model isn't a pair-merging one, which is not supported")


def piece_bytes(model: object) -> dict[int, bytes]:
    """What each piece stands for; control pieces stand for nothing and have no entry."""
    ids = range(model.vocab_size())
    silent = (model.is_control, model.is_unknown, model.is_unused)
    texts = {i: model.id_to_piece(i) for i in ids if not any(kind(i) for kind in silent)}
    return {i: bytes([int(text[3:5], 16)]) if model.is_byte(i) else text.encode() for i, text in texts.items()}


def decode_ids(texts: dict[int, bytes], ids: list[int]) -> str:
    """The text of piece ids; broken characters become U+FFFD."""
    text = b"".join(texts.get(i, b"") for i in ids).decode("utf-8", "replace").replace(SPACE, " ")
    return text.removeprefix(" ")


class PieceTransducer:
    """Encoder and decoder of one model with pair merging, byte fallback and no character rewriting."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        check_model(model)
        ids = range(model.vocab_size())
        self.text = piece_bytes(model)
        self._bytes = {self.text[i][0]: i for i in ids if model.is_byte(i)}
        plain = [i for i in self.text if not model.is_byte(i)]
        self._arcs = {model.id_to_piece(i): i for i in plain}
        # Higher scores merge first.
        self._rank = {i: -model.get_score(i) for i in plain}
        # The last merge that makes each piece; pieces that merging never makes have no arc.
        self._halves: dict[int, tuple[int, int]] = {}
        for piece, i in sorted(self._arcs.items(), key=lambda x: len(x[0])):
            if len(piece) > 1 and not self._split(piece, i):
                del self._arcs[piece]
        # Lengths of the pieces that begin with the same three characters, longest first.
        found: dict[str, set[int]] = {}
        for piece in self._arcs:
            found.setdefault(piece[:3], {1, 2}).add(len(piece))
        self._lengths = {start: tuple(sorted(held, reverse=True)) for start, held in found.items()}
        self._output = {i: (i,) for i in self._arcs.values()}
        self._first_fallback = len(ids)
        self._fallback = count(len(ids))
        self._apart: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        # Text parts into words that no piece spans: before blanks, around line ends, and before signs
        # that no piece joins to what stands before them. Characters beyond ASCII that are joined to
        # such a sign are rare, and texts that hold one are parted at blanks only.
        before: dict[str, set[str]] = {sign: set() for sign in string.punctuation}
        for piece in self._arcs:
            for one, other in zip(piece, piece[1:], strict=False):
                if other in before and one != SPACE:
                    before[other].add(one)
        while bound := [sign for sign in before if any(c.isascii() and c not in before for c in before[sign])]:
            for sign in bound:
                del before[sign]
        signs, end = re.escape("".join(before)), "" if any("\n" in piece for piece in self._arcs) else "\n"
        self._whole = re.compile("[" + re.escape("".join(set().union(*before.values()) - set(before))) + SPACE + "]")
        word, sign = f"[^{SPACE}{signs}{end}]", f"[{signs}]" if signs else "(?!)"
        self._words = re.compile(f"{SPACE}*{word}+|{SPACE}*{sign}+{word}*|{SPACE}+|\n")
        self._blanks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _split(self, piece: str, own: int) -> bool:
        parts = [self._arcs.get(c) for c in piece]
        if None in parts:
            return False
        texts = list(piece)
        while len(texts) > 1:
            merged = [self._arcs.get(a + b) for a, b in zip(texts, texts[1:], strict=False)]
            ranked = [(self._rank[m], at) for at, m in enumerate(merged) if m is not None]
            if not ranked:
                return False
            at = min(ranked)[1]
            if len(texts) == 2:
                self._halves[own] = (self._arcs[texts[0]], self._arcs[texts[1]])
            texts[at : at + 2] = [texts[at] + texts[at + 1]]
        return True

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the two pieces' text gives these two pieces.

        Undoes the latest merge on either side of the seam, step by step; at
        each step the parts that touch must not have a piece of their own
        that merges earlier than what was undone.
        """
        a, b, before = left, right, (float("inf"), 0)
        while True:
            joined = self._arcs.get((self.text[a] + self.text[b]).decode())
            # Of equal ranks the left one merges first.
            if joined is not None and (self._rank[joined], 1) < before:
                return False
            undo = [
                ((self._rank[x], side), x, side)
                for x, side in ((a, 0), (b, 2))
                if x in self._halves and (self._rank[x], side) < before
            ]
            if not undo:
                return True
            before, x, side = max(undo)
            if side == 0:
                a = self._halves[x][1]
            else:
                b = self._halves[x][0]

    def _byte_arc(self, char: str) -> int:
        """A new arc for a character without a piece: its UTF-8 bytes' ids."""
        arc = self._arcs[char] = next(self._fallback)
        self._output[arc] = tuple(self._bytes[b] for b in char.encode("utf-8", "replace"))
        return arc

    def _shortest_path(self, word: str) -> bytes:
        """Ids of a word, by depth-first search over its arcs, longest first.

        Where a path that is open so far ends, no other open path does; so a
        place from which the search had to turn back is never tried again.
        """
        arc_of, apart, lengths_of, pieces = self._arcs.get, self._apart, self._lengths.get, self._first_fallback
        path, lengths, closed = [], [], set()
        at, before, size, below = 0, pieces, len(word), len(word) + 1
        while at < size:
            left = min(below, size - at + 1)
            for length in lengths_of(word[at : at + 3], (2, 1)):
                if length >= left:
                    continue
                arc = arc_of(word[at : at + length])
                if arc is None or at + length in closed:
                    continue
                if before >= pieces or arc >= pieces:
                    break
                free = apart.get(before << 20 | arc)
                if free is None:
                    free = apart[before << 20 | arc] = self._stay_apart(before, arc)
                if free:
                    break
            else:
                if word[at] in self._arcs:
                    closed.add(at)
                    below = lengths.pop()
                    at -= below
                    path.pop()
                    before = path[-1] if path else pieces
                    continue
                arc, length = self._byte_arc(word[at]), 1
            path.append(arc)
            lengths.append(length)
            at += length
            before, below = arc, size + 1
        if max(path) >= pieces:
            path = [i for arc in path for i in self._output[arc]]
        return array("i", path).tobytes()

    def encode(self, text: str) -> bytes:
        """Piece ids of a whole text, as 32-bit integers."""
        if not text:
            return b""
        known, out = self._known, []
        words = self._blanks if self._whole.search(text) else self._words
        for word in words.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                    # Pairs of pieces take less room than words and longer to find again.
                    if len(self._apart) >= 4 * REMEMBERED:
                        self._apart.clear()
                ids = known[word] = self._shortest_path(word)
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids."""
        return decode_ids(self.text, ids)


def _shared(spark: SparkSession, model_file: str) -> str:
    """Have the model file sent to every executor; returns the name it has there."""
    spark.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rsplit("/", 1)[-1]


def _id_lists(found: list[bytes]) -> pa.Array:
    """Rows of piece ids, each given as 32-bit integers."""
    offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def encode_pieces(spark: SparkSession, model_file: str, text: Column) -> Column:
    """Piece ids of whole texts; null and empty texts have none."""
    name = _shared(spark, model_file)
    models: list[PieceTransducer] = []  # one for each task, made with its first batch

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        if not models:
            models.append(PieceTransducer(SparkFiles.get(name)))
        model = models[0]
        return _id_lists([model.encode(t or "") for t in column.to_pylist()])

    # So marked, it runs once a row even where its result is used twice.
    return encode.asNondeterministic()(text)


def encode_and_compare(spark: SparkSession, model_file: str, text: Column) -> Column:
    """A struct of whole texts' piece ``ids`` and whether these decode to the text again (``restored``).

    Null and empty texts have no pieces and are restored. One Python process
    a task does both, where ``decode_pieces`` after ``encode_pieces`` needs two.
    """
    name = _shared(spark, model_file)
    models: list[PieceTransducer] = []  # one for each task, made with its first batch

    @F.arrow_udf("ids array<int>, restored boolean")
    def encode(column: pa.Array) -> pa.Array:
        if not models:
            models.append(PieceTransducer(SparkFiles.get(name)))
        model, found, restored = models[0], [], []
        for value in column:
            text = value.as_py() or ""
            ids = model.encode(text)
            found.append(ids)
            restored.append(model.decode(np.frombuffer(ids, dtype=np.int32).tolist()) == text)
        return pa.StructArray.from_arrays([_id_lists(found), pa.array(restored, pa.bool_())], ["ids", "restored"])

    # So marked, it runs once a row even where both fields are used.
    return encode.asNondeterministic()(text)


def decode_pieces(spark: SparkSession, model_file: str, ids: Column) -> Column:
    """The text of piece ids; null where the ids are."""
    name = _shared(spark, model_file)
    texts: dict[int, bytes] = {}  # filled once for each task, with its first batch

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        if not texts:
            import sentencepiece

            texts.update(piece_bytes(sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))))
        # A row's ids at a time: as Python numbers, those of a whole batch would take much memory.
        ids, ends = column.values.to_numpy(), column.offsets.to_numpy()
        held = column.is_valid().to_pylist()
        rows = zip(held, ends[:-1], ends[1:], strict=True)
        return pa.array([decode_ids(texts, ids[a:b].tolist()) if ok else None for ok, a, b in rows], pa.string())

    return decode(ids)
