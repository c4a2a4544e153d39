"""Text quality by attention over passages.

A document is a bag of passages of about a thousand bytes. Every passage is
encoded from its byte pairs and repeated words; gated attention, learnt from
labels of whole documents only, weighs the passages, and the score is a
logistic function of their weighted mean. Fitting runs on a bounded sample,
scoring on every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroflux.llm.samples import sample_per_class
from agroflux.llm.words import WordHasher, fold, text_runs

PASSAGE_BYTES = 1024
_PAIRS = 128
FEATURES = _PAIRS + 3
_PLAIN = fold(False, bytes([9, 13]))
# Kinds of bytes: letters, digits, blanks and everything beyond ASCII count alike, other signs each for itself.
_KIND = np.arange(256, dtype=np.uint32)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 97, 65, 48, 97


def encode_passages(column: pa.Array, hasher: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of all passages of some texts, and each text's first passage; empty texts have one empty passage."""
    for _, _, data, offsets in text_runs(column, _PLAIN, row_bytes=512):
        length = np.diff(offsets)
        passages = -(-length // PASSAGE_BYTES)
        starts = np.concatenate([[0], np.cumsum(passages)])
        at = np.arange(len(data)) - np.repeat(offsets[:-1], length)
        passage = np.repeat(starts[:-1], length) + at // PASSAGE_BYTES
        kind = _KIND[data]
        pair = ((kind[:-1] * np.uint32(257) + kind[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 7)
        n = starts[-1]
        counts = np.bincount(passage[:-1] * _PAIRS + pair, minlength=n * _PAIRS).reshape(n, _PAIRS)
        words, first = hasher(np.where(data == 10, np.uint8(32), data))
        own = passage[first]
        repeated = np.zeros((n, 2))
        for back in (1, 2):
            same = words[back:] == words[:-back]
            repeated[:, back - 1] = np.bincount(own[back:], weights=same, minlength=n)
        n_words = np.bincount(own, minlength=n)
        size = np.maximum(np.bincount(passage, minlength=n), 1)
        features = np.empty((n, FEATURES), dtype=np.float32)
        features[:, :_PAIRS] = np.sqrt(counts / size[:, None])
        features[:, _PAIRS:-1] = repeated / np.maximum(n_words, 1)[:, None]
        features[:, -1] = n_words / size * 4
        yield features, starts[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    """Encoder, the two attention gates, attention weights and the output layer."""

    encoder: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _forward(vars(self), features, starts)["score"]


def _forward(p: dict[str, np.ndarray], features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    passages = np.diff(np.append(starts, len(features)))
    coded = np.tanh(features @ p["encoder"])
    a, b = np.tanh(coded @ p["tanh_gate"]), _sigmoid(coded @ p["sigmoid_gate"])
    raw = (a * b) @ p["attention"]
    raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), passages))
    share = raw / np.repeat(np.add.reduceat(raw, starts), passages)
    bag = np.add.reduceat(share[:, None] * coded, starts)
    score = _sigmoid(bag @ p["output"] + p["bias"])
    return {"passages": passages, "coded": coded, "a": a, "b": b, "share": share, "bag": bag, "score": score}


def _gradients(p: dict, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict:
    """Of the weighted log loss, by every parameter."""
    f = _forward(p, features, starts)
    coded, a, b, share = f["coded"], f["a"], f["b"], f["share"]
    loss = (f["score"] - labels) * weights
    bag = np.repeat(loss[:, None] * p["output"], f["passages"], axis=0)
    pull = (bag * coded).sum(axis=1)
    raw = share * (pull - np.repeat(np.add.reduceat(share * pull, starts), f["passages"]))
    gate = raw[:, None] * p["attention"]
    tanh, sigmoid = gate * b * (1 - a**2), gate * a * b * (1 - b)
    back = share[:, None] * bag + tanh @ p["tanh_gate"].T + sigmoid @ p["sigmoid_gate"].T
    return {
        "encoder": features.T @ (back * (1 - coded**2)),
        "tanh_gate": coded.T @ tanh,
        "sigmoid_gate": coded.T @ sigmoid,
        "attention": (a * b).T @ raw,
        "output": f["bag"].T @ loss,
        "bias": np.array([loss.sum()]),
    }


def fit(features: np.ndarray, starts: np.ndarray, labels: np.ndarray, *, width: int = 24, steps: int = 400) -> QualityModel:
    """Fit by Adam on all bags at once; both labels weigh the same."""
    draw = np.random.default_rng(7)
    shapes = {
        "encoder": (features.shape[1], width),
        "tanh_gate": (width, 12),
        "sigmoid_gate": (width, 12),
        "attention": (12,),
        "output": (width,),
        "bias": (1,),
    }
    p = {name: draw.normal(0, 0.3, shape) for name, shape in shapes.items()}
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    mean, spread = {k: 0.0 for k in p}, {k: 0.0 for k in p}
    for step in range(1, steps + 1):
        slope = _gradients(p, features, starts, labels, weights)
        for k in p:
            slope[k] = slope[k] + 1e-4 * p[k]
            mean[k] = 0.9 * mean[k] + 0.1 * slope[k]
            spread[k] = 0.999 * spread[k] + 0.001 * slope[k] ** 2
            p[k] = p[k] - 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(**{k: v.astype(np.float32) for k, v in p.items()})


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_class: int = 1000,
) -> QualityModel:
    """Fit on about ``per_class`` documents of either label; only their encoded passages reach the driver."""
    chosen = sample_per_class(labels.select(id_col, label_col), id_col, label_col, per_class)
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            bags = []
            for features, starts in encode_passages(batch.column(0), hasher):
                bags += [x.astype(np.float16).tobytes() for x in np.split(features, starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(bags, pa.binary())], ["label", "bag"])

    encoded = rows.select(text_col, F.col(label_col).cast("int")).mapInArrow(encode, "label int, bag binary")
    found = sorted((bytes(r["bag"]), r["label"]) for r in encoded.toLocalIterator())
    if not found:
        found = [(np.zeros(FEATURES, dtype=np.float16).tobytes(), 1)]
    features = np.frombuffer(b"".join(b for b, _ in found), np.float16).reshape(-1, FEATURES).astype(np.float32)
    sizes = [len(b) // (2 * FEATURES) for b, _ in found]
    return fit(features, np.cumsum([0, *sizes[:-1]]), np.array([label for _, label in found], dtype=np.float64))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Likelihood (0 to 1) that a whole text is of good quality; null and empty texts are scored as one empty passage."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        hasher = WordHasher()
        found = [model.scores(*bag) for bag in encode_passages(column, hasher)]
        return pa.array(np.concatenate(found).astype(np.float64) if found else np.zeros(0))

    return score(text)
