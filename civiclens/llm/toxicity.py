"""Toxicity from two Kneser-Ney models: one of toxic texts, one of ordinary texts.

Whole words are counted.  Each class discounts its own counts and gives the freed mass to counts
that both classes share: a rare word therefore says little about a text's class.  A word that
neither class has seen falls back on its first ``LONG`` bytes, and if these are new on its first
``SHORT`` ones.  A text's raw score is the difference of the two log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.llm.labels import CUT, MAX_LABELLED, best_cut, find, sample_labels, to_unit
from civiclens.llm.words import Words, hash_bytes, mix, slices, words_of

SHORT, LONG = 3, 5
#: Beginnings are counted in this many hashed cells; words are counted each.
CELLS = 1 << 20
DISCOUNT = 0.9
#: One labelled document in this many sets the cut and is not counted.
CUT_SHARE = 5


@dataclass
class ToxicityModel:
    """Log-likelihood ratios: of seen words (hashes, ascending), and of new ones by their beginnings."""

    words: np.ndarray
    ratio: np.ndarray
    seen: np.ndarray
    long: np.ndarray
    short: np.ndarray
    cut: float = np.inf
    spread: float = 1.0

    def scores(self, words: Words) -> np.ndarray:
        short, long = beginnings(words)
        each = np.where(self.seen[long], self.long[long], self.short[short])
        if len(self.words):
            hashes, of = np.unique(words.hashes.view(np.int64), return_inverse=True)
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            each = np.where((self.words[place] == hashes)[of], self.ratio[place][of], each)
        return np.bincount(words.text_of, each, minlength=len(words.first) - 1) / np.maximum(words.counts, 1)


def beginnings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Cells of each word's short and long beginnings."""
    cut = [hash_bytes(words.data, words.start, np.minimum(words.end, words.start + size)) for size in (SHORT, LONG)]
    return tuple((value % np.uint64(CELLS)).astype(np.int64) for value in cut)


def _given(counts: np.ndarray, parents: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood ratios of expressions given their beginnings, and of a new one given each
    beginning.  ``counts`` and ``above`` have a row per class; ``parents`` are places in ``above``."""
    pooled = counts.sum(0)
    shared = pooled / np.maximum(np.bincount(parents, pooled, minlength=CELLS)[parents], 1)
    kinds = [np.bincount(parents[c > 0], minlength=CELLS) for c in counts]
    rest = [np.where(c > 0, DISCOUNT * k / np.maximum(c, 1), 1.0).clip(1e-6, 1) for c, k in zip(above, kinds)]
    given = [np.log(np.maximum(np.maximum(c - DISCOUNT, 0) / np.maximum(s[parents], 1) + r[parents] * shared, 1e-12))
             for c, s, r in zip(counts, above, rest)]
    return given[1] - given[0], np.log(rest[1]) - np.log(rest[0])


def kneser_ney(counts: np.ndarray, parents: np.ndarray, words: np.ndarray, word_counts: np.ndarray,
               word_parents: np.ndarray) -> ToxicityModel:
    """The model of ``counts[level, class, cell]`` and ``word_counts[class, word]``; ``parents`` has the
    short cell of each long one, ``word_parents`` the long cell of each word."""
    short, long = counts.astype(float)
    pooled = short.sum(0) + 0.01
    shared = pooled / pooled.sum()
    first = [(np.maximum(c - DISCOUNT, 0) + (DISCOUNT * max((c > 0).sum(), 1)) * shared) / max(c.sum(), 1) for c in short]
    first = np.log(first[1]) - np.log(first[0])
    given, new = _given(long, parents, short)
    second = first[parents] + given
    given, new_word = _given(word_counts, word_parents, long)
    return ToxicityModel(words, (second[word_parents] + given).astype(np.float32), long.sum(0) > 0, second + new_word, first + new)


def learn_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic",
                   max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on the documents that ``labels`` marks (a bounded sample of ``max_labelled``).

    Without a toxic document among them every text scores 0.
    """
    ids, marks = sample_labels(labels, label, max_labelled)
    aside = mix(ids.astype(np.uint64)) % np.uint64(CUT_SHARE) == 0
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def marked(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[tuple[np.ndarray, Words]]:
        for batch in batches:
            rows, place = find(ids[wanted], batch.column("doc_id"))
            rows = batch.take(pa.array(rows)).append_column("mark", pa.array(marks[wanted][place], pa.int32()))
            for part in slices(iter([rows])):
                yield part.column("mark").to_numpy(), words_of(part.column("text"))

    def listed(level: int, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), level, np.int32)), *map(pa.array, columns)],
                                          ["level", "cell", "parent", "ordinary", "toxic"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, parents = np.zeros((2, 2, CELLS), np.int64), np.zeros(CELLS, np.int64)
        for mark, words in marked(batches, ~aside):
            toxic = mark[words.text_of] == 1
            cells = beginnings(words)
            each, first, of = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(each):
                yield listed(2, each.view(np.int64), cells[1][first], *(np.bincount(of[toxic == kind], minlength=len(each)) for kind in (0, 1)))
            parents[cells[1]] = cells[0]
            for level in (0, 1):
                for kind in (0, 1):
                    counts[level, kind] += np.bincount(cells[level][toxic == kind], minlength=CELLS)
        for level in (0, 1):
            cells = np.flatnonzero(counts[level].sum(0))
            yield listed(level, cells, parents[cells], counts[level, 0, cells], counts[level, 1, cells])

    found = (texts.mapInArrow(count, "level int, cell long, parent long, ordinary long, toxic long")
             .groupBy("level", "cell").agg(F.max("parent").alias("parent"), F.sum("ordinary").alias("ordinary"),
                                           F.sum("toxic").alias("toxic")).toArrow())
    level, cell, parent, ordinary, toxic = (found[name].to_numpy() for name in ("level", "cell", "parent", "ordinary", "toxic"))
    counts, parents = np.zeros((2, 2, CELLS), np.int64), np.zeros(CELLS, np.int64)
    begun, whole = level < 2, np.flatnonzero(level == 2)
    counts[level[begun], 0, cell[begun]], counts[level[begun], 1, cell[begun]] = ordinary[begun], toxic[begun]
    parents[cell[level == 1]] = parent[level == 1]
    whole = whole[np.argsort(cell[whole])]
    model = kneser_ney(counts, parents, cell[whole], np.stack([ordinary[whole], toxic[whole]]), parent[whole])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mark, words in marked(batches, aside):
            yield pa.RecordBatch.from_arrays([pa.array(mark), pa.array(model.scores(words))], ["mark", "score"])

    if counts[:, 1].any():
        rated = texts.mapInArrow(rate, "mark int, score double").toArrow()
        scores = rated["score"].to_numpy()
        if len(scores):
            model.cut, model.spread = best_cut(scores, rated["mark"].to_numpy()), float(scores.std()) / 2
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` for every document.

    Null and empty texts have a raw score of 0, as a text that fits both models alike; repeated
    rows get equal scores; other columns of ``documents`` are ignored; an empty table gives an
    empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches):
            unit = to_unit(model.scores(words_of(part.column("text"))), model.cut, model.spread)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(unit), pa.array((unit >= CUT).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, score double, predicted int"))
