"""Periodic runs: stretches of a text in which a group of words repeats over and over.

A run is as long as its period holds, at least ``MIN_LENGTH`` words and ``MIN_TIMES`` times its
smallest period.  Runs are found with an enhanced suffix array: two neighbouring copies of ``d`` words
that the next word tells apart have suffixes in one LCP interval of depth ``d`` but in different
children of it.  So it's enough to look, for the suffixes outside the largest child, whether the one
``d`` words further or earlier lies in the interval too.  The square found is rotated left as far as
the period holds, and squares with equal ends are one run, whose period is the smallest.

Every word of a run lies in a phrase of ``PHRASE`` words that occurs twice in the text, so other words
are left out of the array first; texts without such phrases need none.  Texts are handled one Arrow
batch at a time, and memory depends on the longest text, not on the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.llm.words import WHITE_SPACE, hash_bytes, mix, slices, text_bytes

MIN_LENGTH, MIN_TIMES = 24, 3
#: A run and its copy one period later share at least this many words (two thirds of ``MIN_LENGTH``).
PHRASE = 16

RUNS = "array<struct<start:long,length:long,period:long>>"


def _dense(keys: np.ndarray) -> np.ndarray:
    """Rank of each key among the distinct ones."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def _repeated(symbols: np.ndarray) -> np.ndarray:
    """Which symbols lie in a phrase of ``PHRASE`` symbols that occurs more than once."""
    phrases = symbols
    width = 1
    while width < PHRASE and len(phrases) > width:
        phrases = mix(phrases[:-width] ^ mix(phrases[width:] + np.uint64(width)))
        width *= 2
    change = np.zeros(len(symbols) + 1, np.int64)
    if width == PHRASE:
        order = np.argsort(phrases)
        same = phrases[order[1:]] == phrases[order[:-1]]
        found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
        change[found] += 1
        change[found + PHRASE] -= 1
    return np.cumsum(change[:-1]) > 0


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols agree from places ``a`` and ``b`` on, or before them (``back``).

    ``levels[k]`` ranks the phrases of ``2 ** k`` symbols at every place."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        step = 1 << k
        x, y = (a - length - step, b - length - step) if back else (a + length, b + length)
        fits = np.minimum(x, y) >= 0
        length += step * (fits & (levels[k][np.where(fits, x, 0)] == levels[k][np.where(fits, y, 0)]))
    return length


def _smaller_children(depths: list[int]) -> np.ndarray:
    """LCP intervals as rows (left, right, depth, and the bounds of the largest child).

    ``depths[p]`` is how many symbols the suffixes at ``p - 1`` and ``p`` share; it ends with 0.
    """
    found, stack = [], [(0, 0, 0, -1)]
    for p in range(1, len(depths)):
        depth, left = depths[p], p - 1
        while stack[-1][0] > depth:
            deep, first, low, high = stack.pop()
            if p - 1 - left > high - low:
                low, high = left, p - 1
            found.append((first, p - 1, deep, low, high))
            left = first
        top = stack[-1]
        if top[0] < depth:
            stack.append((depth, left, left, p - 1))
        elif depth and p - 1 - left > top[3] - top[2]:
            stack[-1] = (depth, top[1], left, p - 1)
    return np.array(found, np.int64).reshape(-1, 5).T


def _ranges(first: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``first`` up to ``after``, and which pair each belongs to."""
    sizes = after - first
    of = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[of], of


def _squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the symbol after it breaks off."""
    symbols, places = levels[0], levels[-1]
    suffixes = np.argsort(places)
    depths = np.concatenate([[0], _common(levels, suffixes[:-1], suffixes[1:]), [0]])
    left, right, depth, low, high = _smaller_children(depths.tolist())
    at, of = _ranges(np.concatenate([left, high + 1]), np.concatenate([low, right + 1]))
    of %= max(len(left), 1)
    start, depth, left, right = suffixes[at], depth[of], left[of], right[of]

    def tells(first: np.ndarray) -> np.ndarray:
        """Squares among pairs of ``first`` and the place ``depth`` symbols on."""
        second = first + depth
        other = np.where(first == start, second, first)
        inside = (other >= 0) & (other < len(places))
        rank = places[np.where(inside, other, 0)]
        inside &= (rank >= left) & (rank <= right)
        inside[inside] = symbols[second[inside]] != symbols[second[inside] + depth[inside]]
        return inside

    ahead, behind = tells(start), tells(start - depth)
    return np.concatenate([start[ahead], (start - depth)[behind]]), np.concatenate([depth[ahead], depth[behind]])


def runs_of(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``symbols`` (64-bit), by start, then period."""
    kept = np.flatnonzero(_repeated(symbols))
    if not len(kept):
        return kept, kept, kept
    # One symbol of its own after each stretch keeps phrases from reaching over its end.
    breaks = np.append(np.flatnonzero(np.diff(kept) > 1), len(kept) - 1)
    ranks = np.insert(_dense(symbols[kept]).astype(np.int64), breaks + 1, len(kept) + np.arange(len(breaks)))
    places = np.insert(kept, breaks + 1, kept[breaks] + 1)
    levels = [_dense(ranks)]
    while levels[-1].max() + 1 < len(ranks):
        step = 1 << (len(levels) - 1)
        after = np.append(levels[-1][step:] + 1, np.zeros(min(step, len(ranks)), np.int32)).astype(np.int64)
        levels.append(_dense((levels[-1].astype(np.int64) << 32) | after))
    start, period = _squares(levels)
    end = start + 2 * period
    start = start - _common(levels, start, start + period, back=True)
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) > 0) | (np.diff(end) != 0)
    length = end - start
    new &= length >= np.maximum(MIN_LENGTH, MIN_TIMES * period)
    start, length, period = places[start[new]], length[new], period[new]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, their offsets, start and end of every word, and each text's first word."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~WHITE_SPACE[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets] = False
    start = np.flatnonzero(inside & ~before)
    ends = ~inside
    ends[offsets] = True
    ends = np.flatnonzero(ends)
    end = ends[np.searchsorted(ends, start, "right")] if len(start) else start
    return data, offsets, start, end, np.searchsorted(start, offsets)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch.column("text")
        data, offsets, start, end, first = _words(texts)
        text_of = np.repeat(np.arange(len(texts)), np.diff(first))
        # A text's words are symbols of its own, so nothing repeats from one text to another.
        symbols = mix(hash_bytes(data, start, end) ^ mix(text_of.astype(np.uint64) + np.uint64(1)))
        at, length, period = runs_of(symbols)
        change = np.zeros(len(start) + 1, np.int64)
        np.add.at(change, at + period, 1)
        np.add.at(change, at + length, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)

        # Kept words with the white space after them, a text's last one without.
        follows = np.zeros(len(kept), np.int64)
        follows[:-1] = text_of[kept[:-1]] == text_of[kept[1:]]
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, start[kept], 1)
        np.add.at(edge, end[kept] + follows, -1)
        taken = np.cumsum(edge)[:len(data)] > 0
        spaced = data.copy()
        spaced[end[kept[follows > 0]]] = 0x20
        sizes = np.concatenate([[0], np.cumsum(taken)])[offsets]
        texts_left = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(sizes.astype(np.int64).tobytes()),
                                                                           pa.py_buffer(spaced[taken].tobytes())])
        runs = pa.StructArray.from_arrays([pa.array(at - first[text_of[at]]), pa.array(length), pa.array(period)],
                                          ["start", "length", "period"])
        bounds = np.searchsorted(at, first).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), runs), texts_left.cast(pa.string())],
            ["doc_id", "runs", "collapsed_text"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, its ``runs`` (start and length in words, smallest period; by start, then
    period) and ``collapsed_text``, the words joined by one space with each run cut to its first period.

    Words are parted by ASCII white space and compared as they are, case included.  A null or blank text
    has no runs and an empty collapsed text.  Repeated rows are treated one by one; other columns are
    left out.  An empty table gives an empty result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_collapse, f"doc_id long, runs {RUNS}, collapsed_text string")


def strongest(runs: Column) -> Column:
    """The run with the most repeats (length over period, exactly); the first one of equals, or null."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: ``n_runs``, the strongest run with its exponent in thousandths (nulls if there is
    none), and hashes of all runs and of the collapsed text."""
    best = F.col("best")
    listed = F.transform("runs", lambda run: F.concat_ws(",", *[run[name].cast("string") for name in ("start", "length", "period")]))
    return (collapse_runs(documents).withColumn("best", strongest(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed_text", 256).alias("collapsed_sha256")))
