"""A large group of made-up near copies, many of them just above or below the threshold."""

from __future__ import annotations

import random

import pytest

from civiclens.llm import near_duplicates as near


@pytest.mark.parametrize("block", [1000, 60])
def test_group_of_near_copies_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    draw = random.Random(11)
    base = [f"w{draw.randrange(500)}" for _ in range(180)]
    texts = []
    for i in range(450):
        words = list(base)
        for place in draw.sample(range(len(words)), draw.randrange(1, 8)):
            words[place] = f"new{draw.randrange(10_000)}"
        texts.append(" ".join(words))
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (text.split() for text in texts)]
    root = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 1 < len(set(root)) < len(root) / 2
    pairs = []
    confirmed = near._confirmed
    monkeypatch.setattr(near, "_confirmed", lambda rows, texts: pairs.append(rows.count()) or confirmed(rows, texts))
    found = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(root))
    assert max(pairs) < 10 * len(texts)
