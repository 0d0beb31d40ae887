"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts, up to ``ORDER`` bytes deep, with the bytes that followed
them.  A byte is coded by the longest context that knows it; every context that doesn't costs an
escape, whose chance is its number of different followers, and rules those followers out below.  So
the code is exact: for any context the chances of all bytes add up to one.  With the statistics
frozen, a text's language is the one that codes it in the fewest bits.

All texts are counted.  A language's tree keeps the contexts that come before at least ``MIN_SHARE``
of its bytes, at most ``1 / MIN_SHARE`` for each depth however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.llm.words import slices, text_bytes

ORDER = 4
MIN_SHARE = 2e-5
UNKNOWN = "und"
#: Runs of bytes whose counts or code lengths a task keeps at hand; beyond, it starts anew.
AT_HAND = 1 << 20
_LANG = 8 * (ORDER + 1)


def letters(text: Column) -> Column:
    """Lower-case words of letters alone, each after a space, or an empty text if there are none."""
    words = F.btrim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "))
    return F.when(words.rlike(r"\p{L}"), F.concat(F.lit(" " * ORDER), words)).otherwise("")


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte after the first ``ORDER`` of each text with the ``ORDER`` bytes before it, as one
    number, and where each text's numbers begin."""
    data, offsets = text_bytes(texts)
    sizes = np.maximum(np.diff(offsets) - ORDER, 0)
    runs = np.zeros(max(len(data) - ORDER, 0), np.int64)
    for i in range(ORDER + 1):
        runs = (runs << 8) | data[i:i + len(runs)]
    inside = np.zeros(len(runs) + 1, np.int64)
    has = sizes > 0
    np.add.at(inside, offsets[:-1][has], 1)
    np.add.at(inside, (offsets[:-1] + sizes)[has], -1)
    return runs[np.cumsum(inside[:-1]) > 0], np.concatenate([[0], np.cumsum(sizes)])


def _sums(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their counts (1 each by default)."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names: dict[str, int] = {}
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def found() -> pa.RecordBatch:
        listed = pa.array(list(names), pa.string()).take(pa.array(keys >> _LANG))
        return pa.RecordBatch.from_arrays([listed, pa.array(keys & ((1 << _LANG) - 1)), pa.array(counts)], ["lang", "run", "n"])

    for batch in slices(batches):
        runs, first = _runs(batch.column("text"))
        langs = np.array([names.setdefault(name, len(names)) for name in batch.column("lang").to_pylist()], np.int64)
        new = _sums(runs | np.repeat(langs << _LANG, np.diff(first)))
        keys, counts = _sums(np.concatenate([keys, new[0]]), np.concatenate([counts, new[1]]))
        if len(keys) > AT_HAND:
            yield found()
            keys, counts = keys[:0], counts[:0]
    yield found()


@dataclass
class Depth:
    """Contexts of one length: their keys, how often they occurred, how many different bytes followed,
    and how often those bytes follow the next shorter context; then the followers and their counts."""

    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    ruled_out: np.ndarray
    followed: np.ndarray
    counts: np.ndarray


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key in the ordered ``keys``, and whether it's there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


@dataclass
class LanguageModel:
    """Context trees of all languages, by depth; keys hold the language above the bytes."""

    names: list[str]
    depths: list[Depth]

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Code length of each run's last byte after the others, a column per language."""
        last = np.tile(runs, len(self.names))
        lang = np.repeat(np.arange(len(self.names)) << _LANG, len(runs))
        cost, left = np.zeros(len(last)), np.ones(len(last), bool)
        ruled_out, known = np.zeros(len(last), np.int64), np.zeros(len(last), np.int64)
        for length in reversed(range(ORDER + 1)):
            depth = self.depths[length]
            wanted = (last & ((1 << (8 * (length + 1))) - 1))
            context, there = _find(depth.contexts, lang | (wanted >> 8))
            follower, seen = _find(depth.followed, lang | wanted)
            there &= left
            seen &= there
            new = np.where(there, depth.kinds[context] - known, 0)
            room = depth.total[context] - ruled_out + new
            cost[seen] += np.log2(room[seen] / depth.counts[follower[seen]])
            left &= ~seen
            escaped = there & ~seen & (new > 0)
            cost[escaped] += np.log2(room[escaped] / new[escaped])
            ruled_out = np.where(there, depth.ruled_out[context], ruled_out)
            known = np.where(there, depth.kinds[context], known)
        cost[left] += np.log2(256 - known[left])
        return cost.reshape(len(self.names), len(runs)).T


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Context trees of every ``lang`` in ``documents``, from all their texts.

    Rows without a language or without a letter teach nothing; repeated rows count each time.
    """
    texts = documents.select(F.col("lang").cast("string").alias("lang"), letters(F.col("text")).alias("text"))
    runs = (texts.where("lang is not null and text != ''").mapInArrow(_count, "lang string, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")))
    lengths = F.explode(F.array(*[F.struct(F.lit(k).alias("length"), F.lit((1 << (8 * (k + 1))) - 1).alias("mask"))
                                  for k in range(ORDER + 1)])).alias("part")
    followed = (runs.select("lang", "run", "n", lengths)
                .groupBy("lang", "part.length", F.col("run").bitwiseAND(F.col("part.mask")).alias("run")).agg(F.sum("n").alias("n")))
    contexts = followed.groupBy("lang", "length", F.shiftright("run", 8).alias("context")).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("run", "n")).alias("followed"))
    sizes = runs.groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("size"))
    kept = (contexts.join(sizes, F.col("lang") == F.col("of")).where(F.col("total") >= MIN_SHARE * F.col("size"))
            .select("lang", "length", F.explode("followed").alias("one")).select("lang", "length", "one.run", "one.n").toArrow())
    return _tree(kept)


def _tree(kept: pa.Table) -> LanguageModel:
    """The model of the kept contexts' followers (``lang``, ``length``, ``run``, ``n``)."""
    names = sorted(set(kept["lang"].unique().to_pylist()))
    code = {name: i for i, name in enumerate(names)}
    langs = kept["lang"].combine_chunks().dictionary_encode()
    langs = np.array([code[name] for name in langs.dictionary.to_pylist()], np.int64)[langs.indices.to_numpy()]
    lengths, runs, counts = (kept[name].to_numpy() for name in ("length", "run", "n"))
    depths: list[Depth] = []
    for length in range(ORDER + 1):
        at = np.flatnonzero(lengths == length)
        followed = (langs[at] << _LANG) | runs[at]
        order = np.argsort(followed)
        followed, n = followed[order], counts[at][order]
        lang, run = followed >> _LANG << _LANG, followed & ((1 << _LANG) - 1)
        contexts, of = np.unique(lang | (run >> 8), return_inverse=True)
        below = np.zeros(len(n), np.int64)
        if length:
            shorter = depths[-1]
            below = shorter.counts[_find(shorter.followed, lang | (run & ((1 << (8 * length)) - 1)))[0]]

        def per_context(values: np.ndarray) -> np.ndarray:
            # A place more, so that looking up a context of an empty depth stays inside.
            return np.append(np.bincount(of, values, len(contexts)).astype(np.int64), 0)

        depths.append(Depth(contexts, per_context(n), per_context(np.ones(len(n))), per_context(below), followed, np.append(n, 0)))
    return LanguageModel(names, depths)


def tell_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred`` and ``score``, the chance of that language among the known
    ones, all being equally likely beforehand.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no language
    is known; of equally short codes the first language by name wins.  Other columns aren't read.
    """
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.names, UNKNOWN], pa.string())
        known, bits = np.zeros(0, np.int64), np.zeros((0, len(model.names)))
        for batch in slices(batches):
            runs, first = _runs(batch.column("text"))
            distinct, of = np.unique(runs, return_inverse=True)
            place, there = _find(known, distinct)
            if not there.all():
                if len(known) > AT_HAND:
                    known, bits, there = known[:0], bits[:0], np.zeros(len(distinct), bool)
                new = distinct[~there]
                known, bits = np.concatenate([known, new]), np.concatenate([bits, model.bits(new)])
                order = np.argsort(known)
                known, bits = known[order], bits[order]
                place = np.searchsorted(known, distinct)
            texts = np.flatnonzero(np.diff(first) * bool(model.names))
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if len(texts):
                codes = np.stack([np.add.reduceat(column[place][of], first[texts]) for column in bits.T], 1)
                best[texts] = codes.argmin(1)
                score[texts] = 1 / np.exp2(np.maximum(codes.min(1, keepdims=True) - codes, -1000)).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names.take(pa.array(best)), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), letters(F.col("text")).alias("text"))
    return rows.mapInArrow(tell, "doc_id long, lang_pred string, score double")
