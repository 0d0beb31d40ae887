"""Drop lines that many documents share, keeping each in one document.

Line keys (stripped, A-Z lower-cased) are hashed to 128 bits.  All hashes are range-partitioned and
sorted by hash, document (latest first) and position; a pass over each partition then meets the
copies of a line one after the other, keeps those in the first document and drops the rest.  The
result is a compressed bitmap per document, not text.  Ranges may part the copies of one line: the
two lines at each partition's edges are counted across partitions first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.session import shared_root

MIN_LENGTH = 20
MIN_DOCUMENTS = 3

_SPACES = b" \t\n\r\x0b\x0c"
_COLUMNS = ["high", "low", "doc", "text_key", "at"]
_SCHEMA = "high long, low long, doc long, text_key long, at long"


def _doc() -> Column:
    """The id that orders documents; those without one count as a single, earliest document."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))


def _line_hashes(batches: Iterator[pa.RecordBatch], min_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, row, place = [], [], []
        for number, text in enumerate(batch.column("text")):
            if text.is_valid:
                for at, line in enumerate(text.as_py().encode().split(b"\n")):
                    key = line.strip(_SPACES).lower()
                    if len(key) >= min_length and (key.isascii() or len(key.decode()) >= min_length):
                        hashes.append(xxhash.xxh3_128_digest(key))
                        row.append(number)
                        place.append(at)
        halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
        row = np.array(row, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(halves[:, 1])), pa.array(np.ascontiguousarray(halves[:, 0])),
             batch.column("doc").take(pa.array(row)), batch.column("text_key").take(pa.array(row)),
             pa.array(place, pa.int64())], _COLUMNS)


def _runs(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted rows: number of the line, its document's number within the line, and per line
    how many documents have it."""
    line = np.concatenate([[True], (table[1:, :2] != table[:-1, :2]).any(1)])
    doc = line | np.concatenate([[True], table[1:, 2] != table[:-1, 2]])
    of = np.cumsum(line) - 1
    docs = np.cumsum(doc)
    within = docs - docs[line][of]
    return of, within, np.bincount(of[doc])


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield np.stack([column.to_numpy() for column in batch.columns], 1)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last line of a partition: how many documents have it, and the latest."""
    first = last = None
    seen = None
    for table in _tables(batches):
        of, _, docs = _runs(table)
        for line in {0, len(docs) - 1}:
            row = table[np.searchsorted(of, line)]
            key, count, latest = tuple(row[:2]), int(docs[line]), int(row[2])
            if last and last[0] == key:
                count, latest = last[1] + count - int(line == 0 and seen == (key, latest)), last[2]
            joined = (key, count, latest)
            if first is None or first[0] == key:
                first = joined
            last = joined
        seen = (tuple(table[-1, :2]), int(table[-1, 2]))
    rows = [edge for edge in dict.fromkeys([first, last]) if edge]
    yield pa.RecordBatch.from_arrays([pa.array([int(value(row)) for row in rows], pa.int64()) for value in (
        lambda row: row[0][0], lambda row: row[0][1], lambda row: row[1], lambda row: row[2])], ["high", "low", "docs", "latest"])


def _drops(batches: Iterator[pa.RecordBatch], edges: dict[tuple[int, int], tuple[int, int]], min_documents: int
           ) -> Iterator[pa.RecordBatch]:
    """Places of the lines to drop.  Held back between batches: a line that too few documents have
    so far, so the lines of a few documents at most."""
    held, open_line = np.zeros((0, 5), np.int64), None

    def decided(table: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(table[:, at])) for at in (2, 3, 4)], ["doc", "text_key", "at"])

    for table in _tables(batches):
        drop = np.zeros(len(table), bool)
        if open_line is not None:
            drop = (table[:, :2] == open_line).all(1)
            if drop.any():
                yield decided(table[drop])
                table = table[~drop]
        table = np.concatenate([held, table])
        held = table[:0]
        if not len(table):
            continue
        of, within, docs = _runs(table)
        drop = (within > 0) & (docs[of] >= min_documents)
        for line in {0, len(docs) - 1}:
            rows = slice(*np.searchsorted(of, [line, line + 1]))
            edge = edges.get(tuple(int(half) for half in table[rows.start, :2]))
            if edge:
                drop[rows] = (edge[0] >= min_documents) & (table[rows, 2] != edge[1])
            elif line == len(docs) - 1 and docs[line] < min_documents:
                held, drop[rows] = table[rows], False
            elif line == len(docs) - 1:
                open_line = table[rows.start, :2]
        yield decided(table[drop])


def line_bitmaps(documents: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc``, ``text_key`` and ``dropped`` for every document that loses lines.

    ``dropped`` is a zlib-compressed bitmap with a bit for each line up to the last one dropped.
    ``doc`` is the id (the smallest long for null) and ``text_key`` the text's hash, which tells
    rows of one id apart; such rows count as one document, and rows that repeat get one bitmap.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(_doc().alias("doc"), F.xxhash64("text").alias("text_key"), "text")
    lines = texts.mapInArrow(lambda batches: _line_hashes(batches, min_length), _SCHEMA)
    lines = (lines.repartitionByRange("high", "low", F.desc("doc"))
             .sortWithinPartitions("high", "low", F.desc("doc"), "text_key", "at").checkpoint())
    # Two rows per partition, however many lines there are.
    edges: dict[tuple[int, int], tuple[int, int]] = {}
    for high, low, docs, latest in lines.mapInArrow(_edges, "high long, low long, docs long, latest long").collect():
        before = edges.get((high, low), (0, latest))
        edges[high, low] = (before[0] + docs, max(before[1], latest))
    drops = lines.mapInArrow(lambda batches: _drops(batches, edges, min_documents), "doc long, text_key long, at long")

    @F.pandas_udf("binary")
    def bitmap(lists: pd.Series) -> pd.Series:
        def packed(places: np.ndarray) -> bytes:
            bits = np.zeros(places.max() + 1, bool)
            bits[places] = True
            return zlib.compress(np.packbits(bits).tobytes())
        return lists.map(packed)

    return (drops.groupBy("doc", "text_key").agg(F.collect_set("at").alias("places"))
            .select("doc", "text_key", bitmap("places").alias("dropped")))


def drop_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Each document as ``document`` (a struct of all its columns) with its ``kept_text``,
    ``n_lines`` and ``n_dropped``.  A null text is an empty line."""
    @F.pandas_udf("kept_text string, n_lines long, n_dropped long")
    def apply(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, bits in zip(texts, dropped):
            text = text or ""
            if bits is None:
                rows.append((text, text.count("\n") + 1, 0))
                continue
            lines = text.split("\n")
            gone = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))
            kept = [line for at, line in enumerate(lines) if at >= len(gone) or not gone[at]]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["kept_text", "n_lines", "n_dropped"])

    rows = documents.select(F.struct("*").alias("document"), _doc().alias("of"), F.xxhash64("text").alias("of_text"))
    rows = rows.join(bitmaps, (F.col("of") == F.col("doc")) & (F.col("of_text") == F.col("text_key")), "left")
    return rows.select("document", apply(F.col("document.text"), "dropped").alias("result")).select("document", "result.*")


def dedup_lines(documents: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` without the lines that ``min_documents`` or more of them share, but for the
    copies in the document with the largest id.

    Lines shorter than ``min_length`` characters stay.  Every document stays, in its own columns,
    even if no line is left.
    """
    rows = drop_lines(documents, line_bitmaps(documents, min_length, min_documents))
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return rows.select(*[changed.get(name, F.col("document")[name]).alias(name) for name in documents.columns])
