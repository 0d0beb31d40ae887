"""Periodic runs against a search by definition, on made-up words and texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from civiclens.llm.periodic_runs import collapse_runs, run_report, runs_of


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping(draw: random.Random, kinds: int, size: int) -> list[int]:
    """Words from ``kinds`` kinds, some of them in loops that end anywhere."""
    words = []
    while len(words) < size:
        some = [draw.randrange(kinds) for _ in range(draw.randrange(1, 20))]
        words += some * draw.choice([1, 1, 3, 9]) + some[:draw.randrange(len(some))]
    return words


def test_runs_match_the_definition():
    draw = random.Random(7)
    for size in [0, 1, 23, 24, 25] + [draw.randrange(300) for _ in range(400)]:
        words = looping(draw, draw.choice([1, 2, 3, 40]), size)[:size]
        assert list(zip(*[part.tolist() for part in runs_of(np.array(words, np.uint64))])) == plain_runs(words)


def test_texts_lose_all_but_the_first_period(spark):
    draw = random.Random(3)
    texts = [" ".join(f"w{word}é" for word in looping(draw, 3, 150)) for _ in range(30)]
    texts += [None, "", " \n\t", "one", " " + "la  " * 23, "la\n" * 24 + "end", "La la " * 12, "x" * 200_000, "a b c " * 20_000,
              texts[0], texts[0] + " " + texts[0], "  b " * 30]
    rows = [(i if i != 5 else None, text, "clash", "clash") for i, text in enumerate(texts)] + [(0, texts[0], "", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string, period string").repartition(3)
    found = sorted(collapse_runs(table).collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    assert len(found) == len(rows)
    by_id = {doc_id: text for doc_id, text, *_ in rows}
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", by_id[row.doc_id] or "")
        want = [(0, 60_000, 3)] if len(words) == 60_000 else plain_runs(words)
        assert [tuple(run) for run in row.runs] == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(word for i, word in enumerate(words) if i not in dropped)
    assert collapse_runs(table.limit(0)).count() == 0


def test_report_names_the_strongest_run(spark):
    texts = {1: "a b c " * 8 + "x " + "d e " * 12 + "y " + "f g " * 12, 2: "nothing here", 3: None}
    rows = {row.doc_id: row for row in run_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (3, 25, 24, 2, 12_000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,24,3\n25,24,2\n50,24,2\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"a b c x d e y f g").hexdigest()
    for row in (rows[2], rows[3]):
        assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
        assert row.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
