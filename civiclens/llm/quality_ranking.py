"""Document quality learned from preference pairs (Bradley-Terry).

A document's score is a weighted sum of features of its text.  The weights are fitted so that
in pairs of one better and one worse labelled document the better one scores higher: logistic
loss on the difference of the two feature rows.  A quantile of the labelled documents' scores,
at their share of worse documents, then separates good from poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.llm.labels import CUT, MAX_LABELLED, find, sample_labels, to_unit
from civiclens.llm.words import mix, slices, text_bytes, words_of

#: Each worse document is compared with this many better ones, and each better with one worse.
PAIRS_PER_DOCUMENT = 8

_KINDS = np.zeros(256, np.int64)
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[ord(c) for c in ".,;:?'\"()-"]] = 3
_KINDS[ord("!")] = 4
_KINDS[[ord(c) for c in "#*$%&<>|/\\=+~^_@{}[]"]] = 5
_KINDS[ord("\n")] = 6


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text: shares of capitals, digits, punctuation, exclamation marks,
    symbols and line ends, word count and length, and how much words and word pairs repeat."""
    data, offsets = text_bytes(texts)
    words = words_of(texts)
    rows, count = len(texts), words.counts
    text_of_byte = np.repeat(np.arange(rows), np.diff(offsets))
    kinds = np.bincount(text_of_byte * 7 + _KINDS[data], minlength=rows * 7).reshape(rows, 7)[:, 1:]
    shares = kinds / np.maximum(np.diff(offsets), 1)[:, None]

    of, per_word = words.text_of, np.maximum(count, 1)
    salt = mix(of.astype(np.uint64))
    def distinct(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        _, at = np.unique(keys ^ salt[:len(keys)], return_index=True)
        return np.bincount(owner[at], minlength=rows)
    single = distinct(words.hashes, of)
    pairs = distinct(words.hashes[:-1] * np.uint64(3) + words.hashes[1:], of[:-1])
    again = np.bincount(of[1:][(words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])], minlength=rows)
    length = np.bincount(of, words.end - words.start, minlength=rows) / per_word
    repeats = np.stack([1 - single / per_word, 1 - pairs / per_word, again / per_word], 1)
    size = np.log1p(count)[:, None]
    steep = np.sqrt(np.clip(np.concatenate([shares, repeats], 1), 0, 1))
    return np.concatenate([shares, np.clip(repeats, 0, 1), steep, size, size ** 2 / 10, np.log1p(length)[:, None],
                           repeats[:, :2] * size], 1)


@dataclass
class QualityModel:
    """Weights of standardised features, the score that separates, and the scores' spread."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights


def fit_pairs(features: np.ndarray, marks: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit on labelled documents (1 better, 0 worse).

    With no pair to compare (no rows, or one kind only) every weight is 0, and all documents
    are predicted to be of the kind that the labels have (of none: better).
    """
    width = features.shape[1]
    mean = features.mean(0) if len(features) else np.zeros(width)
    scale = features.std(0) + 1e-6 if len(features) else np.ones(width)
    better, worse = np.flatnonzero(marks == 1), np.flatnonzero(marks == 0)
    model = QualityModel(mean, scale, np.zeros(width), -1.0 if len(better) or not len(marks) else 1.0, 1.0)
    if not len(better) or not len(worse):
        return model
    draw = np.random.default_rng(seed)
    high = np.concatenate([draw.choice(better, PAIRS_PER_DOCUMENT * len(worse)), better])
    low = np.concatenate([np.repeat(worse, PAIRS_PER_DOCUMENT), draw.choice(worse, len(better))])
    rows = np.clip((features - mean) / scale, -8, 8)
    for _ in range(25):
        slope, bend = 0.01 * len(high) / 100 * model.weights, np.eye(width) * 0.01 * len(high) / 100
        for at in range(0, len(high), 50_000):
            gap = rows[high[at:at + 50_000]] - rows[low[at:at + 50_000]]
            wrong = 1 / (1 + np.exp(np.clip(gap @ model.weights, -30, 30)))
            slope = slope - gap.T @ wrong
            bend = bend + (gap * (wrong * (1 - wrong))[:, None]).T @ gap
        step = np.linalg.solve(bend, slope)
        model.weights = model.weights - step * min(1.0, 2 / np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    scored = model.scores(features)
    model.cut, model.spread = float(np.quantile(scored, len(worse) / len(marks))), float(scored.std())
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                  max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on the documents that ``labels`` marks (a bounded sample of ``max_labelled``)."""
    ids, marks = sample_labels(labels, label, max_labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, place = find(ids, batch.column("doc_id"))
            for part in slices(iter([batch.take(pa.array(rows)).append_column("mark", pa.array(marks[place], pa.int32()))])):
                features = text_features(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("mark"), pa.array(list(features), pa.list_(pa.float64()))], ["mark", "features"])

    rows = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(measure, "mark int, features array<double>").toArrow())
    values = rows["features"].combine_chunks().flatten().to_numpy()
    return fit_pairs(values.reshape(rows.num_rows, -1) if rows.num_rows else np.zeros((0, 1)), rows["mark"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: better) and ``predicted`` for every document.

    Null and empty texts are scored as texts without words; repeated rows get equal scores;
    other columns of ``documents`` are ignored; an empty table gives an empty result.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            raw = (model.scores(text_features(part.column("text"))) if len(model.weights) > 1
                   else np.zeros(part.num_rows))
            unit = to_unit(raw, model.cut, model.spread)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(unit), pa.array((unit >= CUT).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, score double, predicted int"))
