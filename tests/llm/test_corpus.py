"""Corpus operators on small tables with odd rows, against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclens.llm.fingerprints import anchors, compare_neighbours, matches
from civiclens.llm.language_model import learn_language, score_texts
from civiclens.llm.licenses import license_report
from civiclens.llm.line_dedup import dedup_lines
from civiclens.llm.mixing import mix, mixed_documents
from civiclens.llm.near_duplicates import distinct_documents, near_duplicates
from civiclens.llm.packing import pack, pack_histogram, token_pieces
from civiclens.llm.quality_ranking import learn_quality, score_quality
from civiclens.llm.quality_rules import judge, keep_good
from civiclens.llm.storage import stored
from civiclens.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string"


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("river stone cloud paper light garden window silver morning quiet".split())
                    + draw.choice(["", "s", "ed", "er"]) + str(draw.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [prose(i) for i in range(12)]
    texts += [texts[0], texts[1] + " end", None, "", " \n ", "two words", "two words", "Released under the MIT License, mit license",
              "x" * 5000, "shared line of text number one\n" + texts[2], "Shared line of text number one \n" + texts[3],
              "shared line of text number one", "Permission is hereby granted, free of charge, to any kind person obtaining a "
              "copy of this software and associated documentation files"]
    listed = [(i, text, "en", None if i % 7 == 3 else f"s{i % 3}", None, 0.5, "clash") for i, text in enumerate(texts)]
    return listed + [listed[4], (None, texts[5], None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(documents, nothing, rows):
    texts = {doc_id: (text or "").lower().split() for doc_id, text, *_ in rows if doc_id is not None}
    sets = {i: {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))} if w else set() for i, w in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    found = near_duplicates(documents).where("doc_id is not null").distinct().collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), root[i]) for i in sets}
    kept = [r.doc_id for r in distinct_documents(documents).collect()]
    assert Counter(kept) == Counter([i for i in sets if root[i] == i] + [None])
    assert near_duplicates(nothing).count() == 0


def test_shared_lines_stay_in_the_latest_document(documents, nothing):
    text = {r.doc_id: r.text for r in dedup_lines(documents).collect()}
    assert text[21] == prose(2) and text[22] == prose(3) and text[23] == "shared line of text number one"
    assert text[14] == "" and text[16] == " \n "
    assert dedup_lines(nothing).columns == nothing.columns


def test_mix_meets_targets_and_repeats(documents, nothing):
    def place() -> list:
        return sorted((r.source or "", r.doc_id or -1, r.taken) for r in mix(documents).select("document.source", "document.doc_id", "taken").collect())
    per_source = mix(documents).groupBy("document.source").agg(F.sum("taken"), F.first("target"), F.first("source_size"), F.sum("size")).collect()
    for _, taken, target, source_size, size in per_source:
        assert abs(taken - target) <= 3 and source_size == size and target <= 3 * size
    assert sum(r[2] for r in per_source) == pytest.approx(sum(r[4] for r in per_source))
    assert place() == place()
    words = mixed_documents(documents).select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0]
    assert words == sum(r[1] for r in per_source)
    assert mix(nothing).count() == 0


def test_pieces_rebuild_documents_and_fill_sequences(spark, documents, nothing):
    from tokenizers import Tokenizer

    from civiclens.llm.packing import default_tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    packed = pack(stored(token_pieces(documents), "test-pieces")).collect()
    parts, sequences = defaultdict(dict), defaultdict(list)
    for r in packed:
        parts[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in documents.collect():
        ids = [i for start in sorted(parts[r.doc_id]) for i in parts[r.doc_id][start]]
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
    for placed in sequences.values():
        ends = [offset + length for offset, length in sorted(placed)]
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack(stored(token_pieces(nothing), "test-pieces")).count() == 0


def test_packing_patterns_use_every_piece_once():
    draw = random.Random(3)
    histogram = {length: draw.randrange(1, 50) for length in draw.sample(range(1, 2049), 300)}
    used = Counter()
    for pattern, count in pack_histogram(histogram):
        assert sum(pattern) <= 2048
        for length in pattern:
            used[length] += count
    assert used == histogram


def test_licences_are_found_whole_and_in_part(documents, nothing):
    found = {r.doc_id: r for r in license_report(documents).collect()}
    assert (found[19].n_base, found[19].first_word, found[19].last_word, found[19].base_labels) == (2, 3, 5, "mit")
    assert found[24].labels == "mit" and found[24].base_labels == "" and 0 < found[24].score < 1
    assert found[14].n_words == 0 and found[0].labels == ""
    assert license_report(nothing).count() == 0


def test_quality_rules_count_repeats(spark, documents, nothing):
    loud = " ".join(f"word{i}###" for i in range(90))
    twice = "a b c d a b c " + prose(99)
    extra = spark.createDataFrame([(100, loud), (101, twice), (102, "same\nsame\n\n" + prose(98))], "doc_id long, text string")
    verdicts = {r.document.doc_id: r for r in judge(documents.select("doc_id", "text").unionByName(extra)).collect()}
    assert verdicts[0].kept and not verdicts[14].kept and not verdicts[100].kept
    assert (verdicts[101].n_repeat_words, verdicts[102].n_dup_lines, verdicts[100].n_symbols) == (6, 1, 270)
    assert keep_good(documents).columns == documents.columns
    assert judge(nothing).count() == 0


def test_likeness_counts_whole_texts(spark):
    # Made-up noise in the middle of words, whose first and last characters stay.
    noise = " ".join(word[0] + "#qz" + word[1:] for word in prose(0).split())
    texts = [prose(i) for i in range(20)] + [noise] * 10
    kept = {r.document.doc_id for r in judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect() if r.kept}
    assert kept == set(range(20))


def test_fingerprints_tell_edits_from_other_texts(documents, nothing):
    found = {r.doc_id: r for r in compare_neighbours(documents).collect()}
    assert found[0].fingerprint == found[12].fingerprint
    assert found[0].near_edited > 0.3 > found[0].near_next
    assert found[14].n_chars == 0 and compare_neighbours(documents).count() == documents.count()
    assert compare_neighbours(nothing).count() == 0


def test_fingerprints_hold_every_anchor_and_find_a_shared_passage(spark):
    shared = prose(500, 50)
    texts = [prose(501, 900) + " " + shared, prose(502, 400) + " " + shared + " " + prose(503, 500)]
    found = compare_neighbours(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        listed = np.frombuffer(bytes.fromhex(row.fingerprint), [("step", "u1"), ("hash", ">u4")])
        places, hashes = anchors(text.encode())
        assert np.cumsum(listed["step"].astype(int)).tolist() == places.tolist() and listed["hash"].tolist() == hashes.tolist()
    assert found[0].near_next > 0.02


def test_anchors_match_in_order_as_by_brute_force():
    draw = random.Random(5)
    for kinds in (2, 3, 30, 200):
        one, other = ([draw.randrange(kinds) for _ in range(n)] for n in (90, 70))
        best = [[0] * 71 for _ in range(91)]
        for a, b in np.ndindex(90, 70):
            best[a + 1][b + 1] = best[a][b] + 1 if one[a] == other[b] else max(best[a][b + 1], best[a + 1][b])
        assert matches(np.array(one, np.uint32), np.array(other, np.uint32)) == best[90][70]


def test_language_model_beats_word_counts_on_held_out_text(spark, nothing):
    half = [" ".join(("un deux trois" if i % 2 else "one two three").split()[random.Random(i * 99 + k).randrange(3)] + "aeiou"[i % 2]
                     for k in range(60)) for i in range(60)]
    texts = spark.createDataFrame(list(enumerate(half)), "doc_id long, text string")
    model = learn_language(texts.where("doc_id < 40"))
    sums = score_texts(texts.where("doc_id >= 40"), model).agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert sums[1] > sums[0] and sums[2] == 20 * 61
    assert score_texts(nothing, model).count() == 0


def test_classifiers_separate_held_out_texts(spark, nothing):
    texts = [(i, prose(i) + (" grumblefoo grumblebar" * 3 if i % 3 == 0 else "")) for i in range(300)]
    texts += [(i, "LOUD!! " * 60 if i % 3 == 0 else prose(i)) for i in range(300, 600)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic", "int(doc_id % 3 <> 0) as quality")
    for low, learn, score, wanted in ((0, learn_toxicity, score_toxicity, lambda i: i % 3 == 0),
                                      (300, learn_quality, score_quality, lambda i: i % 3 != 0)):
        own = documents.where(f"doc_id between {low} and {low + 299}")
        found = score(own, learn(own, labels.where("doc_id % 5 <> 0"))).where("doc_id % 5 = 0").collect()
        assert np.mean([r.predicted == wanted(r.doc_id) for r in found]) > 0.9
        assert score(own, learn(nothing, labels)).count() == 300


def test_toxicity_tells_words_with_one_beginning_apart(spark):
    # Made-up words: those that mark a toxic text differ from harmless ones only at the end.
    texts = [(i, prose(i) + (" grumblefoo" if i % 3 == 0 else " grumblebar") * 6) for i in range(300)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.selectExpr("doc_id", "int(doc_id % 3 = 0) as toxic")
    found = score_toxicity(documents, learn_toxicity(documents, labels.where("doc_id % 5 <> 0"))).where("doc_id % 5 = 0").collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in found]) > 0.9


def test_folds_follow_the_id_alone(documents):
    from civiclens.llm.jobs import _fold
    for doc_id, fold in documents.select("doc_id", _fold(7)).collect():
        assert fold == (0 if doc_id is None else zlib.crc32(str(doc_id).encode()) % 7)
