"""Corpus jobs and the whole pipeline on a small corpus with odd rows, against plain versions.

All texts here are made up for the tests, harsh words included.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from civiclens.llm import jobs
from civiclens.llm.licenses import license_report

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = r"[^\x20\x09-\x0D]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> dict:
    draw = random.Random(8)
    common = "the river was quiet and old stones lay in morning light while people walked home over a bridge".split()

    def prose(n: int) -> str:
        return " ".join(draw.choice(common) if draw.random() < 0.6 else f"word{draw.randrange(3000)}" for _ in range(n)) + "."

    shared = "This line stands in many texts of the corpus"
    listed = [prose(draw.randrange(60, 200)) for _ in range(120)]
    listed += [f"{shared}\n{prose(90)}\n  {shared.upper()}\t" for _ in range(5)] + [f"{shared} twice only\n{prose(70)}" for _ in range(2)]
    listed += [listed[0], listed[0] + " end", prose(30_000), None, "", "\n \n", "a b c d a b c d a b c", "# * $ % & | < >" * 20,
               "Under the MIT License, or the Apache\n-- License; GNU General Public  License. mit license", "MIT Licensed; ümit license"]
    return dict(enumerate(listed, 5))


@pytest.fixture(scope="module")
def base(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(n, text, "en", [None, "a", "a", "a", "B"][n % 5], len(text or "")) for n, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder


def found(table) -> dict:
    rows = {row.doc_id: row for row in table.collect()}
    return rows


def test_license_phrases(spark, base, texts):
    rows = found(jobs.license_scan(spark, base))
    assert rows.keys() == texts.keys()
    for n, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row, labels = rows[n], {label for _, label in places}
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_later_paragraphs_tell_the_licence(spark):
    excerpts = {
        "mit": """IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
            # LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF""",
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
        "zlib": "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.",
        "boost": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
            accompanying documentation covered by this license (the "Software")""",
        "": "In no event shall the old software of this bridge be liable; the above notice is free of charge to any person",
    }
    rows = spark.createDataFrame([(n, text) for n, text in enumerate(excerpts.values())], "doc_id long, text string")
    assert [row.labels for row in license_report(rows).orderBy("doc_id").collect()] == list(excerpts)


def test_shared_lines(spark, base, texts):
    def key(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for n, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(n)
    rows = found(jobs.shared_lines(spark, base))
    assert rows.keys() == texts.keys()
    for n, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == n]
        assert (rows[n].n_lines, rows[n].n_dropped) == (len(lines), len(lines) - len(kept))
        assert rows[n].kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    assert sum(row.n_dropped for row in rows.values()) == 8


def test_source_mix(spark, base, texts):
    rows = found(jobs.source_mix(spark, base))
    sizes = {n: len(re.findall(WORD, text or "")) for n, text in texts.items()}
    sources = {n: [None, "a", "a", "a", "B"][n % 5] for n in texts}
    held = Counter()
    for n, size in sizes.items():
        held[sources[n]] += size
    weights, targets, left = {"B": 1, "a": 2, None: 3}, {}, float(sum(sizes.values()))
    while weights:
        shares = {source: left * weight / sum(weights.values()) for source, weight in weights.items()}
        full = [source for source in weights if shares[source] > 3 * held[source]]
        for source in full or list(weights):
            targets[source] = float(3 * held[source]) if full else shares[source]
            weights.pop(source)
        left = sum(held.values()) - sum(targets.values())
    taken = Counter()
    for n, row in rows.items():
        assert (row.size, row.source_size) == (sizes[n], held[sources[n]]) and row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[sources[n]])
        taken[sources[n]] += row.taken
    assert all(taken[source] == pytest.approx(target, rel=0.02) for source, target in targets.items())
    assert {n: row.taken for n, row in found(jobs.source_mix(spark, base)).items()} == {n: row.taken for n, row in rows.items()}


def test_quality_counts(spark, base, texts):
    rows = found(jobs.quality_verdicts(spark, base))
    for n, text in texts.items():
        words, lines = re.findall(WORD, text or ""), [line for line in (text or "").split("\n") if re.search(WORD, line)]
        windows = Counter(tuple(words[at:at + 3]) for at in range(len(words) - 2))
        repeated = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = rows[n]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_classifiers_on_held_out_labels(spark, tmp_path):
    draw = random.Random(9)
    plain, harsh = "river stone light morning bridge garden paper window".split(), "vile scum filthy wretch idiot".split()
    marks = {n: int(draw.random() < 0.4) for n in range(400)}
    # A document with mark 1 holds harsh words; for quality, mark 1 stands for whole sentences and 0 for shouted scraps.
    rude = [(n, " ".join(draw.choice(plain + harsh * mark) for _ in range(60)), "en", None, None) for n, mark in marks.items()]
    scraps = [(n, ". ".join(" ".join(draw.choices(plain, k=8)).capitalize() for _ in range(8)) + "." if mark else
               " ".join(draw.choice(["$$$", "BUY!!!", "###", "CLICK", "x9"]) for _ in range(60)), "en", None, None) for n, mark in marks.items()]
    for job, rows, label, fold, held in ((jobs.toxicity_scores, rude, "toxic", 4, 2), (jobs.quality_scores, scraps, "quality", 5, 0)):
        folder = str(tmp_path / label)
        spark.createDataFrame(rows + [(900, None, None, None, None), (901, "", None, None, None)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(list(marks.items()), f"doc_id long, {label} int").write.parquet(f"{folder}/labels.parquet")
        rows = found(job(spark, folder))
        assert len(rows) == 402 and all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows.values())
        tests = [n for n in marks if zlib.crc32(str(n).encode()) % fold == held]
        assert all(rows[n].held_out for n in tests)
        assert sum(rows[n].predicted == marks[n] for n in tests) >= 0.95 * len(tests)


def test_pipeline_keeps_clean_documents_once(spark, base, texts):
    pieces = corpus_pipeline.run(spark, base).collect()
    ids = {row.doc_id for row in pieces}
    assert ids <= texts.keys()
    assert len(ids & set(range(5, 125))) >= 100
    copies = [n for n, text in texts.items() if text and text.startswith(texts[5])]
    assert len(copies) == 3 and len(ids & set(copies)) <= 1
    assert not ids & {n for n, text in texts.items() if len((text or "").split()) < 50}
    used = defaultdict(int)
    for row in sorted(pieces, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == used[row.sequence_id]
        used[row.sequence_id] += row.length
    assert max(used.values()) <= 2048
