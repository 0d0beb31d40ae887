"""Mix sources to target shares of words.

Each document gets a hash-random key.  In key order within its source, documents are taken until
the source's budget of words is used up; a budget above the source's size takes the whole source
once or more and cuts the next round.  Keys are spread evenly, so equal key ranges hold about
equally many documents: word sums of the ranges lead to the range that holds the cut, and only
that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclens.llm.native import word_count, words
from civiclens.session import shared_root

#: Source weights by rank of the source's name, repeating.
WEIGHTS = (1, 2, 3)
MAX_ROUNDS = 3
RANGE_BITS = 10
#: Up to this many sources, their cuts are sent to every executor; beyond, they are joined.
BROADCAST_SOURCES = 10_000


def _key() -> Column:
    """63 random bits that depend on the document alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(17), F.col("doc_id"), F.col("text")), 1)


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Add each source's ``target`` in words to ``sizes`` (``source``, ``source_size``).

    Sources share the words of all by weight; none gets more than ``max_rounds`` times its own,
    and the others share the excess.  A source's fill is the level, in words per unit of weight,
    at which it stops.  With the sources that stop first taken out, what is left for a unit of
    weight rises until the remaining ones can all take it: its highest value is the common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(weight) for weight in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    most = max_rounds * F.col("source_size")
    rows = sizes.select("*", weight.alias("weight")).select("*", (most / F.col("weight")).alias("fill"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.orderBy("fill").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0))
    rows = rows.select("*", (left / F.sum("weight").over(after)).alias("level"))
    level = F.max("level").over(every)
    return rows.select("source", "source_size", F.least(most.cast("double"), level * F.col("weight")).alias("target"))


def source_cuts(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One row per source of ``rows`` (``source``, ``key``, ``size``): its ``target``, how many
    whole ``rounds`` it is taken, the ``cut_key`` where the last round ends, and the words taken
    of the documents at that key (``cut_left`` of ``cut_size``)."""
    rows = rows.withColumn("range", F.shiftright("key", 63 - RANGE_BITS))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.select("*", F.sum("words").over(in_order).alias("up_to"))
    plan = targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_rounds)
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plan = plan.select(F.col("source").alias("of"), "source_size", "target", rounds.alias("rounds"),
                       (budget - rounds * F.col("source_size")).alias("rest"))
    at_cut = (F.col("up_to") >= F.col("rest")) & (F.col("up_to") - F.col("words") < F.col("rest"))
    cut = (ranges.join(plan, F.col("source").eqNullSafe(F.col("of")) & at_cut)
           .select("of", F.col("range").alias("cut_range"), (F.col("rest") - F.col("up_to") + F.col("words")).alias("left")))
    by_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keys = (rows.join(cut, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")))
            .groupBy("source", "key", "left").agg(F.sum("size").alias("cut_size"))
            .select("*", (F.col("left") - F.sum("cut_size").over(by_key) + F.col("cut_size")).alias("cut_left"))
            .where((F.col("cut_left") > 0) & (F.col("cut_left") <= F.col("cut_size"))))
    keys = keys.select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"), "cut_left", "cut_size")
    return (plan.join(keys, F.col("of").eqNullSafe(F.col("cut_source")), "left")
            .select("of", "source_size", "target", "rounds", "cut_key", "cut_left", "cut_size"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Every document with its place in the mix: ``document`` (a struct of all its columns),
    ``size`` in words, ``source_size``, ``target`` and ``taken``, the words that the mix takes of it.

    A null text has no words; documents without a source form a source of their own, ranked last.
    Rows that repeat another in id and text share its place, and a cut among them evenly.  A source
    without words takes nothing; an empty table gives an empty result.  Reruns agree.
    """
    shared_root(documents.sparkSession)
    rows = documents.select(F.struct("*").alias("document"), F.col("source").alias("source"),
                            _key().alias("key"), word_count(F.col("text")).alias("size"))
    cuts = source_cuts(rows.select("source", "key", "size"), weights, max_rounds).checkpoint()
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    last = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.floor(F.col("cut_left") * F.col("size") / F.col("cut_size")))
            .otherwise(0))
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("document", "size", "source_size", "target",
                    (F.col("rounds") * F.col("size") + last).cast("long").alias("taken")))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The mix itself, in the columns of ``documents``: a row for each time a document is taken.

    Where a source's budget ends within a document, that copy has its first words only.
    """
    rows = mix(documents, weights, max_rounds).where("taken > 0")
    rows = rows.select("document", "size", "taken",
                       F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")).cast("int"))).alias("round"))
    part = F.least("size", F.col("taken") - F.col("round") * F.col("size")).cast("int")
    text = F.when(part < F.col("size"), F.array_join(F.slice(words(F.col("document.text")), F.lit(1), part), " ")
                  ).otherwise(F.col("document.text"))
    rows = rows.select("document", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[changed.get(name, F.col("document")[name]).alias(name) for name in documents.columns])
