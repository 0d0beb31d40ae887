"""Merkle manifests against a plain tree, with ties, nulls and several blocks of leaves."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civiclens.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, leaf int, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row[:5]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """Root of a list of nodes, and each node's siblings on the way up."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            first = k // 8 * 8
            siblings[i] += "".join(nodes[first:k]) + "".join(nodes[k + 1:first + 8])
        at = [k // 8 for k in at]
        nodes = [digest("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict[str, set[tuple]]:
    """Subroot, root and hash of siblings by leaf; equal rows have equal leaves but places of their own."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf_of(row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: climb([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, above = climb([trees[name][0] for name in names])
    found = defaultdict(set)
    for name, rest in zip(names, above):
        for (*_, leaf), own in zip(sorted(groups[name]), trees[name][1]):
            found[leaf].add((trees[name][0], root, digest(own + rest)))
    return found


def corpus(n: int) -> list[tuple]:
    """Made-up texts: one large language, small ones, nulls in every column, repeated and changed rows."""
    langs = ["en"] * 12 + ["de", "fr", None, "é", "", "Z", "zz", "aa", "b", "c"]
    rows = [(i, None if i % 50 == 7 else f"Text {i} é" * (i % 4), langs[i % len(langs)],
             None if i % 9 == 0 else f"s{i % 3}", None if i % 11 == 0 else i, None, 1, "clash") for i in range(n)]
    rows += [(None, "no id", "en", None, None, None, 1, "clash"), rows[3], rows[3], (n + 1, "x" * 300_000, "long", "s", 1, None, 1, "")]
    return [(*row[:5], row[1].lower() if row[1] and (row[0] or 0) % 3 == 0 else row[1], *row[6:]) for row in rows]


@pytest.mark.parametrize("n", [0, 1, 9, 1300])
def test_report_matches_a_plain_tree(spark, n):
    rows = corpus(n) if n > 1 else corpus(9)[:n]
    report = merkle.copy_report(spark.createDataFrame(rows, SCHEMA).repartition(5), "copy").collect()
    want = expected(rows) if rows else {}
    assert len(report) == len(rows)
    found = defaultdict(set)
    for row in report:
        found[row.leaf].add((row.subroot, row.root, row.proof_sha256))
    assert found == want
    changed = {row[0] for row in rows if row[1] != row[5]}
    assert {row.doc_id for row in report if not row.verified} == changed
    assert all((row.folded_root == row.root) == row.verified for row in report)


def test_proof_has_the_siblings_themselves(spark):
    rows = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("hash"))
    proofs = {row.record.doc_id: row for row in merkle.manifest(rows, F.col("hash")).collect()}
    leaves = [digest(str(i)) for i in range(20)]
    assert proofs[17].siblings[0].before == leaves[16]
    assert proofs[17].siblings[0].after == leaves[18] + leaves[19]
    assert len(proofs[17].siblings) == 2
