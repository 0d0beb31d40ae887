"""Language scores: word order, counts by definition, odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from civiclens.llm import language_model
from civiclens.llm.language_model import learn_language, score_texts

SCHEMA = "doc_id long, text string, word string, n long"


def table(spark, texts):
    return spark.createDataFrame([(n, text, "other", n) for n, text in enumerate(texts)], SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_the_order_of_words_changes_the_score(spark):
    draw = random.Random(1)
    pairs = [("mad", "cat"), ("sad", "dog"), ("bad", "hen"), ("red", "fox")]  # equal endings, so only the whole word tells
    texts = [" ".join(" ".join(draw.choice(pairs)) for _ in range(20)) for _ in range(50)]
    model = learn_language(table(spark, texts))
    right, swapped = (score_texts(table(spark, [text]), model).first() for text in ("mad cat sad dog bad hen", "mad dog sad hen bad cat"))
    assert right.base_score == pytest.approx(swapped.base_score)
    assert right.score > swapped.score + 2


@pytest.mark.parametrize("frequent", [0, 5, 100_000])
def test_counts_match_their_definition(spark, frequent, monkeypatch):
    draw = random.Random(2)
    texts = [" ".join(draw.choice(["The", "the", "ÄRA", "ära", "x", "new\nline", f"w{draw.randrange(60)}"]) for _ in range(draw.randrange(40)))
             for _ in range(60)] + [None, "", " \t", "x " * 30_000, "the x", "the x"]
    model = learn_language(table(spark, texts[10:]))
    monkeypatch.setattr(language_model, "FREQUENT", max(frequent, 1))
    if not frequent:
        monkeypatch.setattr(language_model, "FREQUENT_CELLS", 0)
    found = {row.doc_id: row for row in score_texts(table(spark, texts), model).collect()}
    counts = Counter(token for text in texts[10:] for token in [*words(text), None])
    total = sum(counts.values())
    assert model.n_tokens == total and len(found) == len(texts)
    for n, text in enumerate(texts):
        each = [*words(text), None]
        assert (found[n].n_tokens, found[n].n_known) == (len(each), sum(counts[token] > 0 for token in each))
        assert found[n].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in each))
    assert found[64].score == pytest.approx(found[65].score)


def test_probabilities_after_a_word_sum_to_one(spark):
    draw = random.Random(3)
    vocabulary = [f"w{n}" for n in range(12)]
    model = learn_language(table(spark, [" ".join(draw.choices(vocabulary, range(1, 13), k=30)) for _ in range(40)]))
    rows = model.table.collect()
    for context in range(len(model.from_parent)):
        mass = sum(model.from_parent[context] * row.root + dict(zip(row.contexts, row.gains)).get(context, 0) for row in rows)
        assert mass + model.from_parent[context] * model.unknown == pytest.approx(1, abs=0.02)
    assert np.all(np.diff(model.common.astype(float)) > 0)


def test_tokens_travel_as_arrays_of_their_part():
    draw = np.random.default_rng(4)
    token, text = draw.integers(0, 2**64, 5000, np.uint64), np.arange(5000, dtype=np.uint16)
    found = language_model._by_part(3, token, text=text)
    assert found["part"] == list(range(8))  # a row per part, not per token
    assert sum(len(each) for name in ("token", "text") for each in found[name]) == 10 * len(token)
    for part, tokens, texts in zip(*found.values()):
        tokens, texts = np.frombuffer(tokens, np.uint64), np.frombuffer(texts, np.uint16)
        assert np.all(tokens >> np.uint64(61) == part) and np.array_equal(token[texts], tokens)
