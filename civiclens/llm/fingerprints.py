"""Fingerprints of texts from closed syncmers.

A run of ``K`` bytes is an anchor if the smallest hash of its inner runs of ``S`` bytes lies at its
first or last one.  That depends on the run alone, so an edit changes only the anchors it touches,
and equal passages have the same anchors wherever they stand.  The fingerprint has every anchor with
its place; two texts are as alike as the share of their anchors that match in the same order.

Neighbouring documents are found by range: documents are dealt into ranges of ids, each range also
gets the first document of the next, and a task reads its ranges in order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.llm.words import mix

K, S = 16, 6
#: A batch of results ends after this many bytes of text.
BATCH_BYTES = 4 << 20
_FIRST = -2**63


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places (in bytes) and 32-bit hashes of a text's closed syncmers.  A text shorter than ``K``
    bytes is one anchor; an empty one has none."""
    if len(text) < K:
        digest = hashlib.blake2b(text, digest_size=4).digest()
        return np.zeros(min(len(text), 1), np.int64), np.frombuffer(digest, "<u4")[:len(text)]
    padded = np.frombuffer(text + bytes(8), np.uint8)
    eight = np.ndarray((len(text),), "<u8", padded, strides=(1,))
    inner = mix(eight[:len(text) - S + 1] & np.uint64((1 << (8 * S)) - 1))
    width = K - S + 1
    least = inner
    done = 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    found = np.flatnonzero((inner[:len(least)] == least) | (inner[width - 1:] == least))
    return found, (mix(eight[found] ^ mix(eight[found + 8])) >> np.uint64(32)).astype(np.uint32)


def fingerprint(places: np.ndarray, hashes: np.ndarray) -> str:
    """All anchors in order, ten hex digits each: two for the distance from the anchor before (or from
    the start), which is at most ``K - S`` bytes, and eight for the hash."""
    listed = np.empty(len(places), [("step", "u1"), ("hash", ">u4")])
    listed["step"], listed["hash"] = np.diff(places, prepend=0), hashes
    return listed.tobytes().hex()


def matches(one: np.ndarray, other: np.ndarray) -> int:
    """The most anchors that can be paired with equal ones so that the pairs stand in the same order
    in both texts (the longest common subsequence)."""
    size = min(len(one), len(other))
    differ = np.flatnonzero(one[:size] != other[:size])
    same = int(differ[0]) if len(differ) else size
    one, other = one[same:], other[same:]
    shared = set(one.tolist()).intersection(other.tolist())
    if not shared:
        return same
    one, other = (np.array([value for value in side.tolist() if value in shared], np.uint32) for side in (one, other))
    kinds, counts = np.unique(one, return_counts=True)
    if counts[np.searchsorted(kinds, other)].sum() <= 8 * (len(one) + len(other)):
        places = defaultdict(list)
        for place in range(len(one) - 1, -1, -1):
            places[int(one[place])].append(place)
        ends: list[int] = []
        for value in other.tolist():
            for place in places[value]:
                at = bisect_left(ends, place)
                ends[at:at + 1] = [place]
        return same + len(ends)

    # Texts that repeat themselves have too many pairs to list; here a bit stands for each place.
    @lru_cache(100)
    def bits(value: int) -> int:
        return int.from_bytes(np.packbits(one == value, bitorder="little").tobytes(), "little")

    every = free = (1 << len(one)) - 1
    for value in other.tolist():
        taken = free & bits(value)
        free = ((free + taken) | (free - taken)) & every
    return same + len(one) - free.bit_count()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of the anchors of both texts that match (0 to 1); two empty texts are alike."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    shared = matches(one, other)
    return shared / (len(one) + len(other) - shared)


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``part`` and ``ahead``, dealt so that a task meets each ``part`` in order
    of ids.  Rows with ``ahead`` are there only as the next document of the part's last one; after
    the last part comes the first document again."""
    spark = documents.sparkSession
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                            order.alias("order"))
    n_parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [number / n_parts for number in range(1, n_parts)]
    bounds = rows.agg(F.min("order").alias("first"), F.percentile_approx("order", shares, 100 * n_parts).alias("inner")).first()
    begins = sorted({bounds["first"], *(bounds["inner"] or [])} - {None})
    listed = F.array(*[F.lit(begin) for begin in begins]).cast("array<long>")
    part = F.size(F.filter(listed, lambda begin: begin <= F.col("order"))) - 1
    rows = rows.withColumn("part", part)
    begins_part = F.get(listed, F.col("part")) == F.col("order")
    before = F.when(F.col("part") == 0, F.lit(len(begins) - 1)).otherwise(F.col("part") - 1)
    copies = F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("ahead")),
                     F.struct(before.alias("part"), F.lit(True).alias("ahead")))
    copies = F.when(begins_part, copies).otherwise(F.slice(copies, 1, 1))
    return (rows.select("doc_id", "text", "order", F.inline(copies))
            .repartition(n_parts, "part").sortWithinPartitions("part", "ahead", "order", F.xxhash64("text"))
            .select("doc_id", "text", "part", "ahead"))


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    The edited text has the last quarter of the characters replaced by as many from the start of
    the next document, in order of ids (after the last one comes the first).  A null text is empty;
    documents without an id come first; rows of one id follow each other in a fixed order.  Other
    columns are ignored; an empty table gives an empty result.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        out, last, mark, held = [], None, None, 0
        for doc_id, text, part, ahead in rows(batches):
            if last and last[2] == part:
                own, next_mark = last[1], anchors(text.encode())
                quarter = len(own) // 4
                edited = (own[:len(own) - quarter] + text[:quarter]).encode()
                edited_mark = anchors(edited)
                out.append((last[0], len(own), hashlib.sha256(edited).hexdigest(), fingerprint(*mark),
                            fingerprint(*edited_mark), likeness(mark[1], edited_mark[1]), likeness(mark[1], next_mark[1])))
                mark, held = next_mark, held + len(edited)
            else:
                mark = None if ahead else anchors(text.encode())
            last = None if ahead else (doc_id, text, part)
            if len(out) == 1000 or held > BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names)
                out, held = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], names)

    return with_next(documents).mapInArrow(
        describe, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
