"""Near copies by min-max hashing.

A text is its set of distinct five-word shingles.  Each of ``HASHES`` hash functions gives two
values, the smallest and the largest hash in the set, and either agrees between two sets with
probability equal to their similarity.  Bands of four values bring similar texts together: at the
threshold of 0.75 a pair misses all 32 bands with probability 5e-6.

Exact copies are one node.  Each node is first compared with one other node that shares a band;
components of the links found leave few bands whose nodes are still apart.  There the rest is
compared in blocks, each pair in the first band it shares, on full sets of short hashes.  A block
returns only the links that join two of its components, so a group of any size gives about as many
links as it has nodes.  Every link is confirmed on full sets of long hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.llm.storage import stored
from civiclens.llm.words import Words, mix, slices, words_of
from civiclens.session import shared_root

SHINGLE = 5
MIN_PERCENT = 75
HASHES = 64
BAND = 4
BLOCK = 1000
#: Pairs whose signatures agree in a smaller share can't be similar (five standard errors).
MIN_AGREED = 0.55
#: Shingles that two sets of short hashes may seem to share by chance.
CHANCE = 2

_ODD = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_FLIP = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))
_STEPS = mix(np.arange(2001, 2001 + SHINGLE, dtype=np.uint64)) | np.uint64(1)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in a row, the text of each, and a hash of each text's
    word sequence.  A shorter text is a single shingle; one without words has none."""
    rows, of = len(words.first) - 1, words.text_of
    place = np.arange(len(of)) - words.first[:-1][of]
    sequence = np.zeros(rows, np.uint64)
    np.add.at(sequence, of, mix(words.hashes + mix(place.astype(np.uint64))))
    whole = np.flatnonzero(place <= words.counts[of] - SHINGLE)
    hashes = np.zeros(len(whole), np.uint64)
    for step in range(SHINGLE):
        hashes += words.hashes[whole + step] * _STEPS[step]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    hashes = np.concatenate([mix(hashes), mix(sequence[short])])
    of = np.concatenate([of[whole], short])
    _, first = np.unique(hashes ^ mix(of.astype(np.uint64)), return_index=True)
    first = first[np.argsort(of[first], kind="stable")]
    return hashes[first], of[first], sequence


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = words_of(part.column("text"))
        hashes, of, sequence = shingles(words)
        size = np.bincount(of, minlength=part.num_rows)
        full = np.flatnonzero(size)
        values = np.zeros((part.num_rows, 2 * HASHES), np.uint64)
        if len(full):
            begins = np.concatenate([[0], np.cumsum(size[full])[:-1]])
            for number in range(HASHES):
                hashed = (hashes ^ _FLIP[number]) * _ODD[number]
                values[full, number] = np.minimum.reduceat(hashed, begins)
                values[full, HASHES + number] = np.maximum.reduceat(hashed, begins)
        values = mix(values)
        bands = mix(values.reshape(part.num_rows, -1, BAND) * _STEPS[:BAND]).sum(2, dtype=np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sequence.view(np.int64)), pa.array(words.counts.astype(np.int64)),
             pa.array(size.astype(np.int64)),
             pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * bands.shape[1], bands.ravel()),
             pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary())],
            ["doc_id", "sequence", "n_words", "n_shingles", "bands", "sketch"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable over ``links`` (``a``, ``b``), for every
    node that isn't its own root.  Every round links nodes to the smallest neighbour they know."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = (links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b")))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    rows = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(iter([batch]), "text_a"):
                sides = [shingles(words_of(part.column(name)))[:2] for name in ("text_a", "text_b")]
                sizes = [np.bincount(of, minlength=part.num_rows) for _, of in sides]
                salted = np.concatenate([hashes ^ mix(of.astype(np.uint64)) for hashes, of in sides])
                of = np.concatenate([of for _, of in sides])
                order = np.argsort(salted)
                shared = np.bincount(of[order[1:]][salted[order[1:]] == salted[order[:-1]]], minlength=part.num_rows)
                linked = (100 * shared >= MIN_PERCENT * (sizes[0] + sizes[1] - shared)) & (sizes[0] > 0)
                yield part.select(["a", "b"]).filter(pa.array(linked))

    return rows.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _short_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as 32-bit hashes."""
    for part in slices(batches):
        hashes, of, _ = shingles(words_of(part.column("text")))
        short, bounds = (hashes >> np.uint64(32)).astype(np.uint32), np.searchsorted(of, np.arange(part.num_rows + 1))
        sets = [np.unique(short[begin:end]).tobytes() for begin, end in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["of", "short"])


def _joining_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that join components of one block; with two blocks, only those from one to the other."""
    node, (_, root) = rows["node"].to_numpy(), np.unique(rows["root"], return_inverse=True)
    own, band = rows["own"].to_numpy(), rows["band"].iat[0]
    across = own.min() != own.max()
    sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), -1)
    earlier = np.stack(rows["bands"])[:, :band]
    sets = [np.frombuffer(short, np.uint32) for short in rows["short"]]
    found = []
    for at in np.flatnonzero(root != np.bincount(root).argmax()):
        near = np.flatnonzero((root != root[at]) & ((own != own[at]) | (not across)))
        near = near[(sketch[near] == sketch[at]).mean(1) >= MIN_AGREED]
        near = near[~(earlier[near] == earlier[at]).any(1)]
        if not len(near):
            continue
        sizes = np.array([len(sets[other]) for other in near])
        place = np.searchsorted(sets[at], joined := np.concatenate([sets[other] for other in near]))
        shared = np.add.reduceat(np.append(sets[at], 0)[place] == joined, np.cumsum(sizes) - sizes, dtype=np.int64)
        # How far each pair is above the threshold; those close to it prove nothing about the others.
        above = 100 * shared - MIN_PERCENT * (len(sets[at]) + sizes - shared)
        doubt = CHANCE * (100 + MIN_PERCENT)
        for best in np.argsort(-above, kind="stable"):
            other = near[best]
            if above[best] < -doubt:
                break
            if root[other] != root[at]:
                found.append((max(node[at], node[other]), min(node[at], node[other])))
                if above[best] >= doubt:
                    root[root == root[other]] = root[at]
    return pd.DataFrame(set(found), columns=["a", "b"], dtype="int64")


def _close_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_joining_pairs`` of each run of rows with equal ``band``, ``value`` and ``blocks``."""
    held = None
    for frame in frames:
        rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
        key = rows[["band", "value", "blocks"]].to_numpy()
        begins = np.concatenate([[0], np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1])
        for begin, end in zip(begins[:-1], begins[1:]):
            yield _joining_pairs(rows.iloc[begin:end])
        held = rows.iloc[begins[-1]:]
    if held is not None and len(held):
        yield _joining_pairs(held)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id reachable over links between similar texts.  Null texts and
    texts without words are linked with nothing.  Rows that share an id count as one document, with
    the links of all its texts; a row without an id is linked with nothing and kept.  Other columns
    are ignored; an empty table gives an empty result.
    """
    shared_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(texts.mapInArrow(_signatures, "doc_id long, sequence long, n_words long, n_shingles long, "
                                                  "bands array<long>, sketch binary"), "signatures")
    linked = signed.where("n_shingles > 0 and doc_id is not null")
    copies = linked.groupBy("sequence", "n_words").agg(F.min("doc_id").alias("node"))
    heads = linked.join(copies.select("node").distinct(), F.col("doc_id") == F.col("node")).select("node", "bands", "sketch")
    banded = heads.select("node", F.posexplode("bands").alias("band", "value"))
    hubs = banded.groupBy("band", "value").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    shared = stored(banded.join(hubs, ["band", "value"]).select("band", "value", "node", "hub"), "bands")

    nodes = shared.select("node").distinct()
    wanted = stored(texts.join(nodes, F.col("doc_id") == F.col("node"), "left_semi"), "texts")
    # The hub that shares most bands with a node is the likeliest to be similar.
    first = (shared.where("hub < node").groupBy("node", "hub").count()
             .groupBy("node").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub")))
    links = _confirmed(first.select(F.col("node").alias("a"), F.col("hub").alias("b")), wanted)
    # An id with several texts ties their copies together.
    same_id = (linked.select("doc_id", "sequence", "n_words").join(copies, ["sequence", "n_words"])
               .where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    links = links.unionByName(same_id).distinct().checkpoint()
    roots = components(links)

    rooted = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = (rooted.groupBy("band", "value").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").withColumn("n_blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
    blocks = (rooted.join(mixed.select("band", "value", "n_blocks"), ["band", "value"])
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
              .withColumn("own", own)
              .withColumn("blocks", F.least("own", "other") * F.col("n_blocks") + F.greatest("own", "other"))
              .join(heads, "node").join(wanted.mapInArrow(_short_sets, "of long, short binary"), F.col("node") == F.col("of"))
              .select("band", "value", "blocks", "own", "node", "root", "sketch", "bands", "short"))
    rest = (blocks.repartition("band", "value", "blocks").sortWithinPartitions("band", "value", "blocks")
            .mapInPandas(_close_pairs, "a long, b long").distinct())
    roots = components(links.unionByName(_confirmed(rest, wanted)))

    component = F.coalesce("root", "doc_id")
    return (signed.join(roots, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def distinct_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of near copies, in the same columns.

    Of rows that share an id one stays; rows without an id all stay.
    """
    kept = near_duplicates(documents).where("kept and doc_id is not null").groupBy(F.col("doc_id").alias("kept_id")).count()
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"))
    single = rows.join(kept, F.col("id") == F.col("kept_id")).dropDuplicates(["id"]).select("document")
    return single.unionByName(rows.where("id is null").select("document")).select("document.*")
