"""Labelled rows that a classifier is fitted on, and the mapping of its raw scores to 0..1."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A fit uses at most this many labelled documents, those with the smallest id hashes.
MAX_LABELLED = 200_000

#: A document is predicted positive from this score on.
CUT = 0.3


def sample_labels(labels: DataFrame, label: str, max_labelled: int = MAX_LABELLED
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Ids (ascending) and 0/1 labels of a bounded sample of ``labels``.

    Rows without an id or a label are left out; a document labelled more than once counts
    as 1 if any of its labels is 1.
    """
    rows = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
            .dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).toArrow())
    ids, marks = rows["doc_id"].to_numpy(), rows["label"].to_numpy()
    order = np.argsort(ids)
    return ids[order], marks[order]


def find(ids: np.ndarray, doc_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have an id in ``ids``, and the places of those rows' ids there."""
    wanted = doc_ids.cast(pa.int64())
    known = wanted.is_valid().to_numpy(zero_copy_only=False)
    values = wanted.fill_null(0).to_numpy()
    place = np.searchsorted(ids, values)
    found = np.flatnonzero(known & (place < len(ids)))
    found = found[ids[place[found]] == values[found]]
    return found, place[found]


def best_cut(scores: np.ndarray, marks: np.ndarray) -> float:
    """The raw score from which predicting 1 gives the highest F1 on these rows."""
    if not len(scores) or not marks.any():
        return np.inf if not len(scores) else float(scores.max()) + 1.0
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(marks[order])
    f1 = 2 * hits / (np.arange(1, len(scores) + 1) + marks.sum())
    at = int(f1.argmax())
    below = scores[order[at + 1]] if at + 1 < len(scores) else scores[order[at]]
    return float(scores[order[at]] + below) / 2


def to_unit(scores: np.ndarray, cut: float, spread: float) -> np.ndarray:
    """Raw scores as 0..1, rising, with ``CUT`` at the raw score ``cut``."""
    if not np.isfinite(cut):
        return np.zeros(len(scores))
    steps = np.clip((scores - cut) / (spread or 1.0), -30, 30)
    return 1 / (1 + np.exp(-steps) * (1 - CUT) / CUT)
