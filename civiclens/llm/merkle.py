"""Merkle manifest of a table: one root hash for all rows, and a proof for each of them.

Rows form one tree per group and the groups' own roots form the tree above.  A node is the SHA-256
of its up to ``FANOUT`` children in lowercase hex, joined.  An aligned block of ``BLOCK`` nodes keeps
each level as one string of fixed-width hashes: parents are hashes of its substrings, and what stands
left and right of a node in its run are the node's siblings.  The blocks' tops are the nodes of the
next round, so a round shrinks the table by ``BLOCK`` and no task ever holds more than one block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclens.llm.native import let
from civiclens.llm.storage import stored

FANOUT = 8
#: Tree levels inside a block, and the nodes it holds.
LEVELS = 3
BLOCK = FANOUT ** LEVELS
HEX = 64
RUN = FANOUT * HEX


def record_hash(*values: Column) -> Column:
    """Hash of one record: each value as its length in UTF-8 bytes, a colon and the value; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings; it equals the manifest's root if the row is untouched."""
    return F.aggregate(siblings, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings_hash(siblings: Column) -> Column:
    """Hash of all siblings, from the leaf's own run up to the root's."""
    return F.sha2(F.array_join(F.transform(siblings, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (``group`` and more) with ``position`` within their group, from 0, and the group's ``size``.

    Rows are sorted over all tasks; a task's part of a group is numbered by itself and shifted by the
    parts before it, so that a group of any size is spread over many tasks.
    """
    keys = [F.col(name).asc_nulls_first() for name in ("group", *order)]
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("place", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("place", 33)
    parts = rows.groupBy("group", part.alias("part")).agg(F.min("place").alias("first"), F.count("place").alias("n"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("group").alias("of"), "part", F.sum("n").over(Window.partitionBy("group")).alias("size"),
                         (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.join(parts, F.col("group").eqNullSafe(F.col("of")) & (part == F.col("part")))
            .select("group", (F.col("place") + F.col("shift")).alias("position"), "size", "node", "row"))


def _parents(level: Column) -> Column:
    """The level above ``level``, both as strings of hashes."""
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * RUN + 1, F.lit(RUN)), 256)), ""
                        ).cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` with their ``levels`` (bottom first) and their ``top``.

    A block of a larger group is folded ``LEVELS`` times, however few nodes it has; a group that fits
    in one block is folded until one node remains.
    """
    members = F.array_sort(F.collect_list(F.struct("position", "node", "row")))
    blocks = nodes.groupBy("group", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        members.alias("members"), F.first("size").alias("size"))
    depth = reduce(lambda rest, level: F.when(F.col("size") <= FANOUT ** level, level).otherwise(rest),
                   reversed(range(LEVELS)), F.lit(LEVELS))
    bottom = F.array_join(F.col("members.node"), "").cast("binary")

    def fold(levels: Column, step: Column) -> Column:
        return F.concat(levels, F.array(let(F.element_at(levels, -1), _parents)))

    steps = F.when(F.col("depth") > 0, F.sequence(F.lit(1), F.col("depth"))).otherwise(F.array().cast("array<int>"))
    return (blocks.withColumn("depth", depth)
            .select("group", "block", "size", "members", F.aggregate(steps, F.array(bottom), fold).alias("levels")))


def _siblings(levels: Column, position: Column) -> Column:
    """What stands before and after a node's path in its run, for each level that is folded."""
    def run(level: Column, height: Column) -> Column:
        at = F.floor(position % BLOCK / F.pow(F.lit(FANOUT), height)).cast("int")
        first = at - at % FANOUT
        return F.struct(F.substring(level, first * HEX + 1, (at - first) * HEX).cast("string").alias("before"),
                        F.substring(level, (at + 1) * HEX + 1, (first + FANOUT - 1 - at) * HEX).cast("string").alias("after"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), run)


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks, bottom first, until each group is down to one node."""
    tables = []
    while True:
        blocks = stored(_blocks(nodes), "merkle-blocks")
        tables.append(blocks)
        if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return tables
        nodes = blocks.select("group", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
                              _top().alias("node"), F.lit(None).cast("string").alias("row"))


def _top() -> Column:
    return F.element_at("levels", -1).cast("string")


def _descend(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """Nodes of the lowest table with all their siblings up to the root.

    ``above`` has a row per group: ``of``, ``at`` (0), the ``siblings`` of the group's top, and ``tops``.
    """
    for blocks in reversed(tables):
        rows = blocks.join(above, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
        member = F.transform("members", lambda one: F.struct(
            one["position"].alias("at"), one["node"].alias("node"), one["row"].alias("row"),
            F.concat(_siblings(F.col("levels"), one["position"]), F.col("siblings")).alias("siblings")))
        above = rows.select(F.col("group").alias("of"), "tops", F.inline(member))
    return above


def manifest(records: DataFrame, leaf: Column, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """A proof for every row: ``record`` (a struct of all its columns), its ``leaf`` hash, the
    ``subroot`` of its group, the table's ``root``, and its ``siblings`` on the way up.

    Leaves stand in ascending ``order`` within their group, groups in ascending order of their name;
    nulls come first, and rows without a group form one.  Rows that tie in ``order`` stand by leaf hash,
    so reruns and other partitionings agree.  A single row is its own subroot and root.  An empty
    table gives an empty result.  Carry only the columns that the reader of the proofs needs.
    """
    rows = records.select(F.col(group).cast("string").alias("group"), leaf.alias("node"), F.struct("*").alias("row"))
    rows = stored(rows.withColumn("key", F.col("row")[order]), "merkle-leaves")
    groups = _climb(_numbered(rows, ["key", "node"]))
    roots = groups[-1].select(F.lit("").alias("group"), _top().alias("node"), F.struct(F.col("group").alias("name")).alias("row"),
                              F.col("group").alias("key"))
    top = _climb(_numbered(roots, ["key"]))
    none = F.array().cast("array<struct<before:string,after:string>>")
    summit = top[-1].select(F.col("group").alias("of"), F.lit(0).alias("at"), none.alias("siblings"), _top().alias("tops"))
    subroots = _descend(top, summit).select(
        F.col("row")["name"].alias("of"), F.lit(0).alias("at"), "siblings",
        F.struct(F.col("node").alias("subroot"), F.col("tops").alias("root")).alias("tops"))
    return _descend(groups, subroots).select(
        F.col("row").alias("record"), F.col("node").alias("leaf"), "tops.subroot", "tops.root", "siblings")


def copy_report(documents: DataFrame, received: str) -> DataFrame:
    """Check a delivered copy of each text, in column ``received``, against the manifest of ``documents``.

    Per document: ``doc_id``, its ``leaf``, ``subroot`` and ``root``, ``proof_sha256`` (hash of its
    siblings), ``folded_root``, the root that follows from the copy, and ``verified``: both roots agree.
    A copy that changed, or turned from or into null, isn't verified; nulls on both sides are.
    """
    def leaf(text: str) -> Column:
        return record_hash(*[F.col(name) for name in ("doc_id", "source", "lang", "n_chars", text)])

    hashes = documents.select("doc_id", "lang", leaf("text").alias("original"), leaf(received).alias("copy"))
    proofs = manifest(hashes, F.col("original"))
    return proofs.select(
        F.col("record.doc_id").alias("doc_id"), "leaf", "subroot", "root",
        siblings_hash(F.col("siblings")).alias("proof_sha256"),
        folded_root(F.col("record.copy"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
