"""Quality rules: counts that any reader can check, and likeness to trusted text.

Likeness compares two multinomials over hashed n-grams of bytes: one of the trusted texts, one of
the whole corpus.  Every run of bytes in a text counts, overlapping ones too.  A document's
ratio is the mean log-likelihood ratio of its n-grams, so its length doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.llm.native import SPACES, let, word_count, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"

CELLS = 1 << 14
#: Bytes of an n-gram.
GRAM = 4
#: Documents whose mean log-likelihood ratio is lower go.
MIN_RATIO = -0.5
#: Trusted texts have at most one such mark in this many words.
LOUD = r"[#*$%&|<>!]|[A-Z]{2}"
TRUSTED_SHARE = 20


def features(documents: DataFrame) -> DataFrame:
    """Per document ``document`` (a struct of its columns), ``text``, ``cells`` (of all its n-grams), and
    whether it is ``trusted``: running prose, long enough, with hardly any symbols, exclamation marks
    or doubled capitals."""
    text = F.coalesce("text", F.lit(""))
    loud = F.regexp_count(text, F.lit(LOUD)) * TRUSTED_SHARE

    def cells_of(data: Column) -> Column:
        places = F.when(F.octet_length(data) >= GRAM, F.sequence(F.lit(1), F.octet_length(data) - GRAM + 1))
        return F.coalesce(F.transform(places, lambda at: F.hash(F.substring(data, at, F.lit(GRAM))).bitwiseAND(F.lit(CELLS - 1))),
                          F.array().cast("array<int>"))

    found = let(word_count(text), lambda count: F.struct(
        let(text.cast("binary"), cells_of).alias("cells"), ((count >= MIN_WORDS) & (loud <= count)).alias("trusted")))
    return documents.select(F.struct("*").alias("document"), "text", found.alias("found")).select("document", "text", "found.*")


def _repeated(words: Column) -> Column:
    """Number of words in windows of three words that the text has twice or more."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(starts, lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)))

    def places(ordered: Column) -> Column:
        def same(at: Column, one: Column) -> Column:
            return F.coalesce(F.get(ordered, at)["key"] == one["key"], F.lit(False))
        again = F.filter(ordered, lambda one, at: same(at - 1, one) | same(at + 1, one))
        return F.size(F.array_distinct(F.flatten(F.transform(
            again, lambda one: F.array(one["at"], one["at"] + 1, one["at"] + 2)))))

    # Only texts that repeat a window need to know where.
    return let(windows, lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(
        let(F.sort_array(F.transform(keys, lambda key, at: F.struct(key.alias("key"), at.alias("at")))), places)))


def counted(rows: DataFrame) -> DataFrame:
    """Add the rules' counts to the columns of ``features``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = let(words(F.col("text")), lambda listed: F.struct(
        F.size(listed).cast("long").alias("n_words"),
        F.length(F.array_join(listed, "")).cast("long").alias("word_chars"),
        _repeated(listed).cast("long").alias("n_repeat_words")))
    return rows.select(
        "document", "text", "cells", counts.alias("counts"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda listed: F.size(listed) - F.size(F.array_distinct(listed))).cast("long").alias("n_dup_lines")
    ).select("document", "text", "cells", "counts.*", "n_symbols", "n_dup_lines")


def log_ratios(rows: DataFrame) -> DataFrame:
    """One row with ``ratios``: for each hashed cell, the log of its share of n-grams in trusted
    texts over its share in all texts (add-one smoothed; all 0 where no text is trusted)."""
    # The outer form keeps the optimizer from computing the cells twice to leave out empty texts.
    counts = (rows.select("trusted", F.explode_outer("cells").alias("cell"))
              .groupBy("cell").agg(F.count("cell").alias("n"), F.count_if("trusted").alias("n_good")))
    cells = rows.sparkSession.range(CELLS).select(F.col("id").cast("int").alias("cell"))
    filled = cells.join(counts, "cell", "left").fillna(0, ["n", "n_good"])
    one = filled.agg(F.sum("n").alias("total"), F.sum("n_good").alias("good"),
                     F.sort_array(F.collect_list(F.struct("cell", "n", "n_good"))).alias("cells"))
    return one.select(F.transform("cells", lambda cell: F.when(F.col("good") == 0, 0.0).otherwise(
        F.log((cell["n_good"] + 1) / (F.col("good") + CELLS)) - F.log((cell["n"] + 1) / (F.col("total") + CELLS)))
    ).alias("ratios"))


def judge(documents: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """Verdict on every document: ``document`` (a struct of its columns), the counts, ``base_failed``, ``ratio``, ``kept``.

    ``base_failed`` marks texts under ``MIN_WORDS`` words or with over ``MAX_REPEAT_PERCENT`` % of
    their words in repeated windows; the others are kept from ``min_ratio`` on.  Null and empty
    texts have no words and fail.  Repeated rows are judged alike; an empty table
    gives an empty result.
    """
    rows = features(documents)
    ratios = log_ratios(rows).scalar()
    rows = counted(rows).select("*", ratios.alias("ratios"))
    total = F.aggregate("cells", F.lit(0.0), lambda total, cell: total + F.get("ratios", cell))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    rows = rows.select("*", failed.alias("base_failed"), (total / F.greatest(F.size("cells"), F.lit(1))).alias("ratio"))
    return rows.select("document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "ratio", (~F.col("base_failed") & (F.col("ratio") >= min_ratio)).alias("kept"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, in their own columns."""
    # A plain filter on ``kept`` would be moved to the scan and count every text several times.
    kept = F.explode_outer(F.when(F.col("kept"), F.array("document"))).alias("document")
    return judge(documents).select(kept).where("document is not null").select("document.*")
