"""Token ids of texts that are put together from parts.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from civiclens.llm import packing
from civiclens.llm.packing import TokenIds, default_tokenizer


@pytest.fixture()
def encoder() -> TokenIds:
    with open(default_tokenizer(), encoding="utf-8") as file:
        return TokenIds(file.read())


def test_ids_equal_those_of_whole_texts(encoder, monkeypatch):
    monkeypatch.setattr(packing, "PARTS_KEPT", 3000)  # so that some are forgotten on the way
    draw = random.Random(1)
    pieces = [*" \n\t\r\x0b\x00\x1c\x85\xa0  　'\"’“.,-_#<|>é×÷ßÿ½²ªаж漢字۵é\U0001f600\U0001d7ce", "  ", "'s", "'LL", "'re", "don't",
              "word", " The", "12", "x1", "<|endoftext|>", "ſ"]
    for _ in range(60):
        texts = ["".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(50)] + [None, "", " ", "é", "\xa0 a"]
        ids, first = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [
            encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    ids, first = encoder.encode(pa.array([None, ""]))
    assert len(ids) == 0 and first.tolist() == [0, 0, 0]


def test_a_word_is_encoded_once_whatever_follows_it(encoder):
    encoder.encode(pa.array(["a word, a word.", "! 7 a"]))
    known = len(encoder.known)
    encoder.encode(pa.array(["a word! a word, 7. a word"]))
    assert len(encoder.known) == known
