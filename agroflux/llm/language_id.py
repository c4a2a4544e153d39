"""Language of texts, by a string kernel.

The kernel of two texts is the number of byte n-grams of one to four bytes
that occur in both, over the geometric mean of what occurs in each. Nyström
landmarks, a few training texts, turn it into vectors, on which kernel ridge
regression fits one weight vector per language. Scoring is two products of a
batch's presence matrix with small matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroflux.llm.samples import sample_per_class
from agroflux.llm.words import ALNUM_FOLD, text_runs

GRAMS = 1 << 13
LONGEST = 4
UNDETERMINED = "und"


def presence(column: pa.Array) -> Iterator[np.ndarray]:
    """Which hashed n-grams occur in each text, as 0 and 1, for a few hundred texts at a time."""
    for first, end, data, offsets in text_runs(column, ALNUM_FOLD, row_bytes=4096):
        row = np.repeat(np.arange(end - first, dtype=np.int64), np.diff(offsets))
        held = np.zeros((end - first) * GRAMS, dtype=np.float32)
        gram = np.zeros(len(data), dtype=np.uint32)
        for n in range(LONGEST):
            size = len(data) - n
            if size <= 0:
                break
            gram = (gram[:size] << np.uint32(8)) | data[n:]
            slot = ((gram + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
            within = row[:size] == row[n:]
            held[(row[:size] * GRAMS + slot)[within]] = 1
        yield held.reshape(-1, GRAMS)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    whitening: np.ndarray
    weights: np.ndarray

    def margins(self, held: np.ndarray) -> np.ndarray:
        """One value per text and language, about 1 for its own and 0 for others."""
        return _vectors(held, self.landmarks, self.whitening) @ self.weights


def _vectors(held: np.ndarray, landmarks: np.ndarray, whitening: np.ndarray) -> np.ndarray:
    kernel = held @ landmarks / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))
    out = kernel @ whitening
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def train_language_model(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 600,
    landmarks_per_language: int = 32,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit on about ``per_language`` texts of every language, and on a short piece from inside each."""
    rows = docs.select(id_col, text_col, lang_col).where(F.length(F.trim(text_col)) > 0)
    sample = sample_per_class(rows, id_col, lang_col, per_language)
    start = F.pmod(F.xxhash64(id_col), F.greatest(F.length(text_col) - 60, F.lit(1))).cast("int") + 1
    pieces = F.array(F.col(text_col), F.substring(F.col(text_col), start, F.lit(60)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [x.tobytes() for held in presence(batch.column(0)) for x in np.packbits(held > 0, axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), batch.column(1)], ["bits", "lang"])

    packed = sample.select(F.explode(pieces).alias("text"), lang_col).mapInArrow(pack, "bits binary, lang string")
    found = sorted((r["lang"], bytes(r["bits"])) for r in packed.toLocalIterator())
    languages = sorted({lang for lang, _ in found})
    if not languages:
        nothing = np.zeros((1, 1), dtype=np.float32)
        return LanguageModel([UNDETERMINED], np.zeros((GRAMS, 1), dtype=np.float32), nothing, nothing)
    held = np.unpackbits(np.frombuffer(b"".join(b for _, b in found), np.uint8).reshape(len(found), -1), axis=1)
    held = held.astype(np.float32)
    own = np.array([languages.index(lang) for lang, _ in found])
    # The longest texts' grams tell most; an evenly spaced choice keeps short ones among the landmarks.
    order = np.argsort(held.sum(axis=1), kind="stable")
    chosen = np.concatenate(
        [
            rows[np.linspace(0, len(rows) - 1, min(len(rows), landmarks_per_language)).astype(int)]
            for rows in (order[own[order] == k] for k in range(len(languages)))
        ]
    )
    landmarks = (held[chosen] / np.sqrt(np.maximum(held[chosen].sum(axis=1, keepdims=True), 1))).T
    values, vectors = np.linalg.eigh(landmarks.T @ landmarks)
    whitening = vectors / np.sqrt(np.maximum(values, 1e-3))
    x = _vectors(held, landmarks, whitening)
    # Each language weighs the same, however many texts it has.
    weight = 1 / np.bincount(own)[own][:, None]
    target = (own[:, None] == np.arange(len(languages))).astype(np.float32)
    gram = x.T @ (x * weight) + ridge / len(x) * np.eye(x.shape[1])
    weights = np.linalg.solve(gram, x.T @ (target * weight))
    return LanguageModel(languages, *(np.ascontiguousarray(m, dtype=np.float32) for m in (landmarks, whitening, weights)))


def has_letter(text: Column) -> Column:
    """Whether a text has any letter to tell its language by; null texts have none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct of the likeliest language and its score (0 to 1); ``und`` and 0 for texts without a letter."""

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        margins = [model.margins(held) for held in presence(column)]
        margins = np.concatenate(margins) if margins else np.zeros((0, len(model.languages)))
        best = pa.array(margins.argmax(axis=1), pa.int32())
        score = np.clip(margins.max(axis=1, initial=0), 0, 1).astype(np.float64)
        return pa.StructArray.from_arrays([pa.array(model.languages).take(best), pa.array(score)], ["lang", "score"])

    found = predict(text)
    lettered = has_letter(text)
    return F.struct(
        F.when(lettered, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
        F.when(lettered, found["score"]).otherwise(0.0).alias("score"),
    )
