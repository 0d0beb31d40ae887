"""Language identification: exact code lengths, a plain recount, and unseen made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from civiclens.llm.languages import MIN_SHARE, ORDER, learn_languages, tell_languages

SYLLABLES = {"en": "the ing tion er and wh ough", "de": "ung sch ein keit über der ß", "ja": "の に は を た が で"}
SCHEMA = "doc_id long, text string, lang string, score string, run int"


def prose(seed: int, lang: str, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    texts = [(i, prose(i, lang), lang, "clash", 1) for i, lang in enumerate(["en"] * 20 + ["de"] * 6 + ["ja"] * 4)]
    return texts + [(100, None, "en", "", 1), (101, "123 !?", "de", "", 1), (102, prose(9, "en"), None, "", 1), texts[0]]


@pytest.fixture(scope="module")
def model(spark, rows):
    return learn_languages(spark.createDataFrame(rows, SCHEMA).repartition(4))


def plain_bits(rows: list[tuple], lang: str, context: bytes, byte: int) -> float:
    """Code length of ``byte`` after ``context``, straight from the texts."""
    followers = defaultdict(Counter)
    for _, text, of, *_ in rows:
        if of == lang and text and any(letter.isalpha() for letter in text):
            data = (" " * ORDER + text.lower()).encode()
            for i in range(ORDER, len(data)):
                for length in range(ORDER + 1):
                    followers[data[i - length:i]][data[i]] += 1
    size = sum(followers[b""].values())
    bits, ruled_out = 0.0, set()
    for length in reversed(range(ORDER + 1)):
        seen = followers.get(context[ORDER - length:], Counter())
        if sum(seen.values()) < max(1, MIN_SHARE * size):
            continue
        left = {value: n for value, n in seen.items() if value not in ruled_out}
        room = sum(left.values()) + len(left)
        if byte in left:
            return bits + math.log2(room / left[byte])
        if left:
            bits += math.log2(room / len(left))
        ruled_out |= set(seen)
    return bits + math.log2(256 - len(ruled_out))


def test_code_lengths_match_a_recount(model, rows):
    for context, byte in [(b" the", ord("r")), (b" the", ord("z")), (b"zzzz", ord("e")), (b"ught", 0xC3), (b"\xe3\x81\xae\xe3", 0x81)]:
        run = np.array([int.from_bytes(context + bytes([byte]), "big")], np.int64)
        for lang, bits in zip(model.names, model.bits(run)[0]):
            assert bits == pytest.approx(plain_bits(rows, lang, context, byte))


def test_chances_of_all_bytes_add_up_to_one(model):
    for context in (b"    ", b" the", b"qqqq", b"nsch", "の".encode() + b"\xe3"):
        runs = np.array([int.from_bytes(context + bytes([byte]), "big") for byte in range(256)], np.int64)
        assert np.exp2(-model.bits(runs)).sum(0) == pytest.approx(np.ones(3))


def test_unseen_texts_are_told_apart(spark, model):
    new = [(i, prose(1000 + i, lang, 5), lang, "", 1) for i, lang in enumerate(list(SYLLABLES) * 30)]
    odd = [(500, None, None, "", 1), (501, "", None, "", 1), (502, " 42 -- ", "en", "", 1), (None, prose(3, "de").upper(), None, "", 1),
           (503, prose(4, "ja", 60_000), None, "", 1), (504, "x", None, "", 1), new[0]]
    told = {row.doc_id: row for row in tell_languages(spark.createDataFrame(new + odd, SCHEMA).repartition(3), model).collect()}
    assert sum(told[doc_id].lang_pred == lang for doc_id, _, lang, *_ in new) >= 89
    assert [(told[i].lang_pred, told[i].score) for i in (500, 501, 502)] == [("und", 0.0)] * 3
    assert told[None].lang_pred == "de" and told[503].lang_pred == "ja"
    assert all(0 <= row.score <= 1 for row in told.values())


def test_nothing_to_learn_from(spark, rows):
    nothing = spark.createDataFrame([], SCHEMA)
    untaught = learn_languages(nothing)
    assert untaught.names == []
    assert {row.lang_pred for row in tell_languages(spark.createDataFrame(rows, SCHEMA), untaught).collect()} == {"und"}
    assert tell_languages(nothing, untaught).count() == 0
