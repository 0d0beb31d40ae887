"""Hierarchical Pitman-Yor language model: learned from a corpus, used to score texts.

Tokens are words and one end per text.  A token sits in the restaurant of its context, the word
before it.  A word that makes up less than one token in ``COMMON`` shares its restaurant with others
of the same ending: it would have too few guests to say much, and at most ``COMMON`` words can be
above that share, however large the corpus is.  All context restaurants have one parent, whose guests
are their tables.  A sweep of Gibbs sampling seats all guests of a word in a restaurant anew, given
everyone else; the probabilities that the sweeps predict are averaged.

Seating a word needs only its own counts and a few totals per context, so words are dealt over the
cluster.  The most frequent words' probabilities are sent to every executor.  The others stay where
they are: words are split into parts by their hash, and each slice of the texts sends every part the
tokens that belong there, as arrays, and gets back a sum per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.llm.storage import stored
from civiclens.llm.words import Words, hash_bytes, mix, slices, words_of

COMMON = 50_000
#: Contexts that are no common word: the beginning of a text, and endings by their hash.
ENDINGS = 32
SWEEPS, WARM_UP = 3, 1
STRENGTH = 1.0
#: Words sent to every executor at most, and the cells (a word in a context) that they have at most.
FREQUENT, FREQUENT_CELLS = 100_000, 3_000_000
#: A task sums its counts up to this many cells before it passes them on.
HELD_CELLS = 2_000_000
#: Words are split into at least ``2**PART_BITS`` parts by their hash, each with up to about this many tokens.
PART_BITS, PART_TOKENS = 5, 8_000_000
#: Up to this many guests, the number of their tables is drawn from its exact distribution.
EXACT = 32

_END = np.uint64(0x5EED << 20)


@dataclass
class Totals:
    """What a sweep needs to know of all words: tables and guests per context, tables of the parent."""

    tables: np.ndarray
    guests: np.ndarray
    parent_tables: float
    words: int
    discount: float

    def from_parent(self) -> np.ndarray:
        """Per context, the probability that a token comes from the parent."""
        return (STRENGTH + self.discount * self.tables) / (STRENGTH + self.guests)

    def unknown(self) -> float:
        """The parent's probability of a word that training hasn't seen."""
        return ((STRENGTH + self.discount * self.parent_tables) / (STRENGTH + self.tables.sum())) / (self.words + 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in the ascending ``table``, and which of them are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def tokens(words: Words, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number (a hash), context and text of every token; ``common`` words are contexts of their own."""
    counts = words.counts + 1
    of = np.repeat(np.arange(len(counts)), counts)
    inner = np.ones(len(of), bool)
    inner[np.cumsum(counts) - 1] = False
    token = np.full(len(of), _END)
    token[inner] = words.hashes
    ending = hash_bytes(words.data, np.maximum(words.start, words.end - 2), words.end) % np.uint64(ENDINGS - 1) + np.uint64(1)
    place, own = _find(common, words.hashes)
    context = np.zeros(len(of), np.int64)
    context[np.flatnonzero(inner) + 1] = np.where(own, ENDINGS + place, ending.astype(np.int64))
    return token, context, of


def _cell(token: np.ndarray, context: np.ndarray) -> np.ndarray:
    """One number for a word in a context."""
    return token ^ mix(context.astype(np.uint64) + np.uint64(1))


def _summed(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, context and count of each cell, from parts of the same form."""
    token, context, n = (np.concatenate(column) for column in zip(*parts))
    _, first, of = np.unique(_cell(token, context), return_index=True, return_inverse=True)
    return token[first], context[first], np.bincount(of, n, minlength=len(first)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch], cells: Callable[[Words], tuple[np.ndarray, np.ndarray]]
             ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word, context and count of the ``cells`` of all texts, summed over as many texts as can be held."""
    held, new = [], 0
    for part in slices(batches):
        token, context = cells(words_of(part.column("text")))
        held.append(_summed([(token, context, np.ones(len(token), np.int64))]))
        new += len(held[-1][0])
        if new > HELD_CELLS // 2:
            held, new = [_summed(held)], 0
            if len(held[0][0]) > HELD_CELLS:
                yield held.pop()
    if held:
        yield _summed(held)


def _common_words(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes, ascending, of the words that make up at least one token in ``COMMON``; the number of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word, _, n in _counted(batches, lambda words: (words.hashes, np.zeros(len(words.hashes), np.int64))):
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = stored(texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") * COMMON >= total).select("word").toArrow()["word"].to_numpy()
    return np.sort(common.view(np.uint64)), total


def _by_part(bits: int, token: np.ndarray, **columns: np.ndarray) -> dict[str, list]:
    """Each ``part`` of the words that ``token`` has, with its tokens and their other columns as bytes."""
    order = np.argsort(token, kind="stable")
    part, first = np.unique(token[order] >> np.uint64(64 - bits), return_index=True)
    ends = np.append(first[1:], len(token))
    return {"part": part.tolist()} | {
        name: [values[begin:end].tobytes() for begin, end in zip(first, ends)]
        for name, values in ((name, column[order]) for name, column in {"token": token, **columns}.items())}


def _merged_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of one part with their ``cells``, from what the tasks counted."""
    held, new = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            held.append((np.frombuffer(row["token"], np.uint64), np.frombuffer(row["context"], np.uint16).astype(np.int64),
                         np.frombuffer(row["n"], np.uint32).astype(np.int64)))
            new += len(held[-1][0])
            if new > HELD_CELLS // 2:
                held, new = [_summed(held)], 0
    token, context, n = _summed(held)
    order = np.argsort(token, kind="stable")
    word, first = np.unique(token[order], return_index=True)
    cells = pa.StructArray.from_arrays([pa.array(context[order].astype(np.int32)), pa.array(n[order])], ["context", "n"])
    yield pa.RecordBatch.from_arrays(
        [pa.array(word.view(np.int64)), pa.ListArray.from_arrays(np.append(first, len(token)).astype(np.int32), cells)], ["word", "cells"])


def _log_tables(discount: float) -> np.ndarray:
    """Log weights of ``t`` tables for ``n`` guests (generalised Stirling numbers)."""
    table = np.full((EXACT + 1, EXACT + 1), -np.inf)
    table[1, 1] = 0
    for n in range(1, EXACT):
        for t in range(1, n + 2):
            stay = table[n, t] + np.log(n - t * discount) if t <= n else -np.inf
            table[n + 1, t] = np.logaddexp(table[n, t - 1], stay)
    return table


def _seat(guests: np.ndarray, new: np.ndarray, chance: np.ndarray, discount: float, weights: np.ndarray) -> np.ndarray:
    """Tables for ``guests`` of a dish each, where ``new`` is the weight of a new table and ``chance``
    a uniform number.  After ``EXACT`` guests, the others come in groups of an eighth of those seated."""
    tables = np.ones(len(guests))
    first = np.minimum(guests, EXACT)
    for n in np.unique(first[first > 1]):
        rows = np.flatnonzero(first == n)
        logs = weights[n, 1:n + 1] + np.arange(1, n + 1) * np.log(new[rows])[:, None]
        shares = np.cumsum(np.exp(logs - logs.max(1)[:, None]), 1)
        tables[rows] = 1 + (shares < chance[rows, None] * shares[:, -1:]).sum(1)
    seated = EXACT
    rows = np.flatnonzero(guests > seated)
    while len(rows):
        group = seated // 8
        come = np.minimum(guests[rows] - seated, group)
        share = new[rows] / (new[rows] + seated - discount * tables[rows])
        tables[rows] += np.floor(come * share + (chance[rows] * seated) % 1)
        seated += group
        rows = rows[guests[rows] > seated]
    return np.minimum(tables, guests)


class _Lexicon:
    """Words of a batch with their guests per context, and how they are seated."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        cells = batch.column("cells")
        self.word = batch.column("word").to_numpy()
        self.size = np.diff(cells.offsets.to_numpy())
        values = cells.flatten()
        self.context, self.guests = values.field(0).to_numpy(), values.field(1).to_numpy()
        self.of = np.repeat(np.arange(len(self.word)), self.size)

    def sweeps(self, history: list[Totals]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per sweep the tables of each cell, the parent's tables, and the parent's probabilities."""
        tables, parent = np.ones(len(self.of)), np.ones(len(self.word))
        weights = _log_tables(history[0].discount)
        seed = mix(self.word.view(np.uint64))
        for number, totals in enumerate(history):
            discount = totals.discount
            served = np.bincount(self.of, tables, minlength=len(self.word))
            known = (served - discount * parent) / (STRENGTH + totals.tables.sum()) + totals.unknown()
            new = (STRENGTH + discount * totals.tables[self.context]) * known[self.of]
            chance = lambda salt: (mix(salt + np.uint64(number)) >> np.uint64(11)) / 2.0**53
            tables = _seat(self.guests, new, chance(seed[self.of] + self.context.astype(np.uint64) * np.uint64(977)), discount, weights)
            served = np.bincount(self.of, tables, minlength=len(self.word)).astype(np.int64)
            above = (STRENGTH + discount * totals.parent_tables) / (totals.words + 1)
            parent = _seat(served, np.full(len(served), above), chance(~seed), discount, weights)
            yield tables, parent, served


@dataclass
class LanguageModel:
    """``table`` has a row per word: ``word``, ``n``, ``root`` (the parent's probability), and for the
    contexts it was seen in ``contexts`` and ``gains``, what these add."""

    table: DataFrame
    n_tokens: int
    n_words: int
    common: np.ndarray
    from_parent: np.ndarray
    unknown: float
    part_bits: int


def learn_language(texts: DataFrame) -> LanguageModel:
    """The model of the column ``text`` (all rows; null texts are empty)."""
    common, total_words = _common_words(texts)
    n_contexts = ENDINGS + len(common)
    bits = max(PART_BITS, (total_words // PART_TOKENS).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token, context, n in _counted(batches, lambda words: tokens(words, common)[:2]):
            yield pa.RecordBatch.from_pydict(_by_part(bits, token, context=context.astype(np.uint16), n=n.astype(np.uint32)))

    cells = (texts.select("text").mapInArrow(count, "part long, token binary, context binary, n binary")
             .groupBy("part").applyInArrow(_merged_cells, "word long, cells array<struct<context:int,n:long>>"))
    lexicon = stored(cells, "lexicon")
    each = lexicon.select(F.inline("cells")).groupBy("context").agg(
        F.sum("n").alias("guests"), F.count("*").alias("tables"), F.count_if(F.col("n") == 1).alias("once"),
        F.count_if(F.col("n") == 2).alias("twice")).toPandas()
    guests, tables = np.zeros(n_contexts), np.zeros(n_contexts)
    guests[each["context"]], tables[each["context"]] = each["guests"], each["tables"]
    n_words = lexicon.count()
    once, twice = float(each["once"].sum()), float(each["twice"].sum())
    discount = min(max((once + 0.5) / (once + 2 * twice + 1), 0.1), 0.95)
    history = [Totals(tables, guests, n_words, n_words, discount)]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_contexts + 1)
        for batch in batches:
            words = _Lexicon(batch)
            *_, (tables, parent, _) = words.sweeps(history)
            sums += np.append(np.bincount(words.context, tables, minlength=n_contexts), parent.sum())
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums[slots])], ["slot", "tables"])

    for _ in range(SWEEPS):
        sums = lexicon.mapInArrow(total, "slot long, tables double").groupBy("slot").agg(F.sum("tables")).collect()
        found = np.zeros(n_contexts + 1)
        for slot, value in sums:
            found[slot] = value
        history.append(Totals(found[:-1], guests, found[-1], n_words, discount))

    used = history[1 + WARM_UP:]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _Lexicon(batch)
            root, gains = np.zeros(len(words.word)), np.zeros(len(words.of))
            for number, (tables, parent, served) in enumerate(words.sweeps(history[:-1])):
                if number >= WARM_UP:
                    totals = history[number + 1]
                    root += ((served - discount * parent) / (STRENGTH + totals.tables.sum()) + totals.unknown()) / len(used)
                    gains += (words.guests - discount * tables) / (STRENGTH + guests[words.context]) / len(used)
            offsets = np.concatenate([[0], np.cumsum(words.size)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.word), pa.array(np.bincount(words.of, words.guests, minlength=len(root)).astype(np.int64)),
                 pa.array(root), pa.ListArray.from_arrays(offsets, words.context.astype(np.int32)),
                 pa.ListArray.from_arrays(offsets, gains.astype(np.float32))], ["word", "n", "root", "contexts", "gains"])

    table = lexicon.mapInArrow(predict, "word long, n long, root double, contexts array<int>, gains array<float>")
    return LanguageModel(stored(table, "language-model"), int(guests.sum()), n_words, common,
                         np.mean([totals.from_parent() for totals in used], 0), float(np.mean([t.unknown() for t in used])), bits)


def _by_word(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Words of the model, ascending, with their count and root; their cells, ascending, and what these add."""
    table = table.combine_chunks().sort_by("word")
    word, contexts, gains = (table[name].combine_chunks() for name in ("word", "contexts", "gains"))
    word = word.to_numpy()
    cell = _cell(np.repeat(word.view(np.uint64), np.array(contexts.value_lengths())), contexts.flatten().to_numpy())
    order = np.argsort(cell)
    return word, table["n"].to_numpy(), table["root"].to_numpy(), cell[order], gains.flatten().to_numpy()[order]


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` of
    every document: log10 probabilities by add-one word counts and by the model.

    A null or empty text is an end alone.  Repeated rows are scored each; other columns are ignored;
    an empty table gives an empty result.
    """
    sizes = model.table.select("n", F.size("contexts").alias("cells")).orderBy(F.desc("n")).limit(FREQUENT).toPandas()
    beyond = sizes["n"][sizes["cells"].cumsum() > FREQUENT_CELLS]
    least = max(beyond.max() if len(beyond) else 0, sizes["n"].min() if len(sizes) == FREQUENT else 0)
    frequent = documents.sparkSession.sparkContext.broadcast(_by_word(model.table.where(F.col("n") > int(least)).toArrow()))
    smoothed, back, common = model.n_tokens + model.n_words + 1, model.from_parent, model.common
    bits, unknown = model.part_bits, model.unknown

    def sums(words: tuple[np.ndarray, ...], token: np.ndarray, context: np.ndarray, text: np.ndarray, rows: int) -> dict[str, bytes]:
        """Per text, how many of its tokens are known, and their two scores."""
        word, n, root, cell, gain = words
        place, known = _find(word, token.view(np.int64))
        seen, there = _find(cell, _cell(token, context))
        count, parent, more = np.zeros(len(token)), np.full(len(token), unknown), np.zeros(len(token))
        count[known], parent[known], more[there] = n[place[known]], root[place[known]], gain[seen[there]]
        return {"n_known": np.bincount(text[known], minlength=rows).astype(np.uint32).tobytes(),
                "base_score": np.bincount(text, np.log10((count + 1) / smoothed), minlength=rows).tobytes(),
                "score": np.bincount(text, np.log10(back[context] * parent + more), minlength=rows).tobytes()}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            for at in range(0, batch.num_rows, 1 << 16):  # so that 16 bits tell the text
                part = batch.slice(at, 1 << 16)
                token, context, of = tokens(words_of(part.column("text")), common)
                _, known = _find(frequent.value[0], token.view(np.int64))
                own = {"part": number % (1 << bits), "slice": number, "doc_ids": part.column("doc_id").to_pylist(),
                       "text": np.arange(part.num_rows, dtype=np.uint16).tobytes(),
                       "n_tokens": np.bincount(of, minlength=part.num_rows).astype(np.uint32).tobytes(),
                       **sums(frequent.value, token[known], context[known], of[known], part.num_rows)}
                rest = _by_part(bits, token[~known], context=context[~known].astype(np.uint16), text=of[~known].astype(np.uint16))
                yield pa.RecordBatch.from_pylist(
                    [own, *({"slice": number, **dict(zip(rest, row))} for row in zip(*rest.values()))], looked_up)
                number += 1

    def rate(rows: pa.Table, words: pa.Table) -> pa.Table:
        """Tokens of one part, summed per text."""
        found, words = [], _by_word(words)
        for row in rows.to_pylist():
            if row["doc_ids"] is None:
                text, of = np.unique(np.frombuffer(row["text"], np.uint16), return_inverse=True)
                row |= {"text": text.tobytes(), **sums(words, np.frombuffer(row["token"], np.uint64),
                                                       np.frombuffer(row["context"], np.uint16).astype(np.int64), of, len(text))}
            found.append(row)
        return pa.Table.from_pylist(found, rated)

    def add(rows: pa.Table) -> pa.Table:
        """One row per text of a slice."""
        own = rows.filter(rows["doc_ids"].is_valid()).to_pylist()[0]
        joined = lambda name, kind: np.frombuffer(b"".join(rows[name].to_pylist()), kind)
        text, size = joined("text", np.uint16), len(own["doc_ids"])
        columns = {name: np.bincount(text, joined(name, kind), minlength=size)
                   for name, kind in (("n_known", np.uint32), ("base_score", float), ("score", float))}
        return pa.table({"doc_id": pa.array(own["doc_ids"], pa.int64()), "n_tokens": np.frombuffer(own["n_tokens"], np.uint32).astype(np.int64),
                         **columns, "n_known": columns["n_known"].astype(np.int64)}).select(["doc_id", "n_tokens", "n_known", "base_score", "score"])

    whole, blob = pa.int64(), pa.binary()
    rated = pa.schema({"slice": whole, "doc_ids": pa.list_(whole), "text": blob, "n_tokens": blob, "n_known": blob,
                       "base_score": blob, "score": blob})
    looked_up = pa.schema([("part", whole), *rated, ("token", blob), ("context", blob)])
    kinds = "slice long, doc_ids array<long>, text binary, n_tokens binary, n_known binary, base_score binary, score binary"
    tokens_of = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                 .mapInArrow(look_up, f"part long, {kinds}, token binary, context binary"))
    words = model.table.where(F.col("n") <= int(least)).withColumn("part", F.shiftrightunsigned("word", 64 - bits))
    return (tokens_of.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(rate, kinds)
            .groupBy("slice").applyInArrow(add, "doc_id long, n_tokens long, n_known long, base_score double, score double"))
