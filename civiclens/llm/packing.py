"""Pack tokenised documents into sequences of equal length with little padding.

Documents are cut into pieces of at most a sequence.  Packing looks at the histogram of piece
lengths alone: lengths are placed longest first, each into the emptiest packs that have room, and
equal packs are handled together as one pattern with a count.  Pieces of a length are ranked, and
their ranks lead back to the patterns' places.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclens.llm.words import WHITE_SPACE, hash_bytes, slices, text_bytes

SEQUENCE = 2048
END_ID = 1
#: Pieces of one length are ranked in this many groups.
RANK_GROUPS = 1024
#: A worker remembers the ids of about this many different parts of texts.
PARTS_KEPT = 1_000_000

# Kinds of bytes: letters, digits, other visible ones, white space.  0: not told from the byte alone.
_LETTER, _DIGIT, _SIGN, _SPACE = 1, 2, 3, 4
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = _SIGN
_KIND[ord("0"):ord("9") + 1] = _DIGIT
_KIND[ord("A"):ord("Z") + 1] = _KIND[ord("a"):ord("z") + 1] = _LETTER
_KIND[WHITE_SPACE] = _SPACE


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the parts of UTF-8 texts begin that byte-level vocabularies encode on their own.

    No id spans the start of white space, or a change between letters, digits and signs; an
    apostrophe may belong to the letters after it.  Where a byte leaves open what it is, there is no cut.
    """
    kind = _KIND[data]
    latin = np.flatnonzero(data[:-1] == 0xC3)  # the letters from À to ÿ, × and ÷ aside
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    kind[latin] = kind[latin + 1] = _LETTER
    before, here = kind[:-1], kind[1:]
    cut = (before != here) & (before > 0) & (before < _SPACE) & (here > 0) & ((data[:-1] != ord("'")) | (here != _LETTER))
    # White space beyond ASCII begins with one of these bytes.
    other = np.flatnonzero((here == _SPACE) & (before == 0) & (data[:-1] >= 0x80))
    cut[other] = (data[other - 1] != 0xC2) & ((data[other - 2] < 0xE1) | (data[other - 2] > 0xE3))
    begins = np.append(False, cut)[:len(data)]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


class TokenIds:
    """Token ids of whole texts.  Parts of texts are encoded once and remembered by their 64-bit hash."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.known, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, "<u4")

    def learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Encode ``parts``; their ``hashes`` ascend and are not known yet."""
        ids, size = [self.ids], []
        for at in range(0, len(parts), 4096):
            found = [each.ids for each in self.tokenizer.encode_batch_fast(parts[at:at + 4096], add_special_tokens=False)]
            size += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), "<u4"))
        place, begin = np.searchsorted(self.known, hashes), len(self.ids) + np.cumsum([0, *size])[:-1]
        self.known, self.ids = np.insert(self.known, place, hashes), np.concatenate(ids)
        self.begin, self.size = np.insert(self.begin, place, begin), np.insert(self.size, place, size)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row (little-endian unsigned 32-bit), and where each text's ids begin."""
        if len(self.known) > PARTS_KEPT or len(self.ids) > 8 * PARTS_KEPT:
            self.forget()
        data, offsets = text_bytes(texts)
        start = part_starts(data, offsets)
        for token in self.added:  # may lie across parts, so such a text is one part
            for text in np.flatnonzero(pc.match_substring(texts.fill_null(""), token).to_numpy(zero_copy_only=False)):
                start = start[(start <= offsets[text]) | (start >= offsets[text + 1])]
        end = np.append(start[1:], len(data))
        hashes, first, of = np.unique(hash_bytes(data, start, end), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            whole = data.tobytes()
            self.learn(hashes[new], [whole[start[at]:end[at]].decode() for at in first[new]])
        place = np.searchsorted(self.known, hashes)[of]
        size = self.size[place]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.begin[place] - (ends - size), size) + np.arange(size.sum())]
        return ids, np.append(0, ends)[np.searchsorted(start, offsets)]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TokenIds:
    """One encoder for all tasks of a worker, so later tasks find the parts that earlier ones encoded."""
    return TokenIds(vocabulary)


def token_pieces(documents: DataFrame, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``ids`` (binary, as in ``TokenIds``) and ``doc_tokens``.

    Every document ends with ``end_id``; a null or empty text has that id alone.  Repeated rows
    give pieces each; other columns are ignored.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    end, width = np.array([end_id], "<u4").tobytes(), 4 * SEQUENCE

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(vocabulary.value)
        for part in slices(batches):
            token_ids, first = encoder.encode(part.column("text"))
            rows = []
            for doc_id, begin, stop in zip(part.column("doc_id").to_pylist(), first[:-1], first[1:]):
                ids = token_ids[begin:stop].tobytes() + end
                rows += [(doc_id, start // 4, ids[start:start + width], len(ids) // 4)
                         for start in range(0, len(ids), width)]
            doc_ids, starts, pieces, totals = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array([len(ids) // 4 for ids in pieces], pa.int64()), pa.array(pieces, pa.binary()),
                 pa.array(totals, pa.int64())], ["doc_id", "start", "length", "ids", "doc_tokens"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long"))


def pack_histogram(histogram: dict[int, int], room: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (the lengths in a sequence) and how many sequences use each, for ``histogram[length]`` pieces."""
    packs: dict[int, Counter] = defaultdict(Counter)
    fills: list[int] = []

    def add(pattern: tuple[int, ...], count: int) -> None:
        fill = sum(pattern)
        if count and not packs[fill]:
            heapq.heappush(fills, fill)
        if count:
            packs[fill][pattern] += count

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and fills and fills[0] + length <= room:
            pattern, count = packs[fills[0]].popitem()
            if not packs[fills[0]]:
                heapq.heappop(fills)
            used = min(left, count)
            add(pattern, count - used)
            add(pattern + (length,), used)
            left -= used
        each = room // length
        add((length,) * each, left // each)
        add((length,) * (left % each), int(left % each > 0))
    return [(pattern, count) for fill in sorted(packs) for pattern, count in packs[fill].items()]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of equally long pieces in rank order: where a run begins (``length << 44 | rank``),
    its first sequence and its offset there.  The next rank goes to the next sequence."""
    begun: Counter = Counter()
    runs, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            runs.append((length << 44 | begun[length], sequence, offset))
            begun[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(runs), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def pack(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``, ``start``, ``length``, others).

    The histogram has at most ``SEQUENCE`` lengths, whatever the number of pieces.  ``pieces`` is
    read three times, so it should be a stored table.  An empty table gives an empty result.
    """
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS))
    groups = pieces.groupBy("length", group.alias("rank_group")).agg(F.count("*").alias("n"))
    histogram = {row["length"]: row["n"] for row in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    begin, sequence, offset = places(pack_histogram(histogram))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy() << 44 | rank.to_numpy()
        run = np.searchsorted(begin, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + key - begin[run], "offset": offset[run]})

    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.select(F.col("length").alias("of_length"), F.col("rank_group").alias("of_group"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_group = Window.partitionBy("length", "rank_group").orderBy("doc_id", "start")
    ranked = pieces.withColumn("rank_group", group).withColumn("in_group", F.row_number().over(in_group) - 1)
    ranked = ranked.join(before, (F.col("length") == F.col("of_length")) & (F.col("rank_group") == F.col("of_group")))
    placed = ranked.withColumn("place", place("length", F.col("before") + F.col("in_group")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")

