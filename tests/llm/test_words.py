"""Texts in slices: the same rows, and no memory kept once they are done.  All texts are made up for the tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from civiclens.llm.words import slices


def resident_mb() -> float:
    with open("/proc/self/statm", encoding="ascii") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 2**20


def test_slices_hold_every_row_once():
    texts = ["a" * 3_000_000, None, "", *["b c" * 1000] * 2000]
    found = [text for part in slices(iter([pa.RecordBatch.from_pydict({"text": texts})])) for text in part["text"].to_pylist()]
    assert found == texts


@pytest.mark.skipif(not os.path.exists("/proc/self/statm"), reason="the system doesn't tell a process's memory")
def test_freed_memory_goes_back_to_the_system():
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 400] * 1000})
    before = resident_mb()
    kept = []
    for part in slices(iter([batch])):
        parts = [bytes(1000) for _ in range(200_000)]
        kept.append(bytes(1000))  # lies behind the freed ones
        del parts
    assert resident_mb() - before < 60
