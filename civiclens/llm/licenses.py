"""Find licence texts and phrases in documents.

Every run of ``k`` words in every text is hashed and joined to the places where licence templates
have it.  Matches of one template that lie on a diagonal (same distance between the place in the
text and the place in the template) belong to one copy of it; words added or left out shift the
diagonal a little, so neighbouring diagonals of long templates are merged.  Each match is verified
word by word before it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.llm.native import let

#: Short phrases, which must stand complete: phrase and label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Characteristic sentences, of which MIN_SHARE must stand: sentence and label.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "to deal in the software without restriction including without limitation the rights to use copy modify merge "
    "publish distribute sublicense and or sell copies of the software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit",
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in "
    "an action of contract tort or otherwise": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied "
    "warranties": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this program is distributed in the hope that it will be useful but without any warranty": "gpl",
    "under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "the software is provided as is and the author disclaims all warranties with regard to this software": "isc",
    "in no event will the authors be held liable for any damages arising from the use of this software": "zlib",
    "the origin of this software must not be misrepresented you must not claim that you wrote the original "
    "software": "zlib",
    "to any person or organization obtaining a copy of the software and accompanying documentation covered by this "
    "license": "boost",
    "distributed under the boost software license": "boost",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under a creative commons attribution": "cc",
}
MIN_SHARE = 0.6
#: Diagonals of one sentence that are at most this far apart belong together.
DRIFT = 3
PHRASE_GRAM, SENTENCE_GRAM = 2, 4

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Lower-case words of a text: runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _grams(words: Column) -> Column:
    """Hashes of all runs of two words, then of all runs of four."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.transform(starts, lambda word, at: F.xxhash64(word, F.get(words, at + 1)))
    return let(pairs, lambda two: F.concat(two, F.transform(
        F.slice(two, F.lit(1), F.greatest(F.size(two) - 2, F.lit(0))),
        lambda pair, at: F.xxhash64(pair, F.get(two, at + 2)))))


def _placed(rows: DataFrame) -> DataFrame:
    """A row for each hash of ``grams``, with its length in words and first word."""
    pairs = F.greatest(F.size("words") - 1, F.lit(0))
    return (rows.select("*", F.posexplode_outer("grams").alias("place", "hash")).drop("grams")
            .withColumn("gram", F.when(F.col("place") < pairs, PHRASE_GRAM).otherwise(SENTENCE_GRAM))
            .withColumn("at", F.when(F.col("place") < pairs, F.col("place")).otherwise(F.col("place") - pairs)))


def templates(spark: SparkSession) -> DataFrame:
    """Places of all hashes in the phrases and sentences above (a fixed, small table)."""
    listed = [F.struct(F.lit(number).alias("template"), F.lit(label).alias("label"), F.lit(text in PHRASES).alias("phrase"),
                       F.split(F.lit(text), " ").alias("words"))
              for number, (text, label) in enumerate({**PHRASES, **SENTENCES}.items())]
    rows = spark.range(1).select(F.inline(F.array(*listed)))
    rows = _placed(rows.select("*", _grams(F.col("words")).alias("grams")))
    rows = rows.where(F.col("gram") == F.when(F.col("phrase"), PHRASE_GRAM).otherwise(SENTENCE_GRAM))
    return rows.select("template", "label", "phrase", "hash", F.col("gram").alias("own_gram"), F.col("at").alias("own_at"),
                       (F.size("words") - F.col("gram") + 1).alias("grams"),
                       F.slice("words", F.col("at") + 1, F.col("gram")).alias("own_words"))


def license_spans(documents: DataFrame) -> DataFrame:
    """Copies of licence phrases and sentences: ``doc_id``, ``text_key``, ``label``, ``phrase``
    (a complete short phrase), ``first_word``, ``last_word`` (word numbers from 0), ``share`` found.

    ``text_key`` is the text's hash and tells rows of one id apart.  Null and empty texts have no
    spans; repeated rows yield theirs once; other columns are ignored.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), text_words(F.col("text")).alias("words"))
    rows = rows.select("*", let(F.col("words"), _grams).alias("grams"))
    places = templates(documents.sparkSession)
    # Texts that share no hash with any template need not be taken apart.
    hashes = places.agg(F.collect_set("hash")).scalar()
    rows = rows.withColumn("grams", F.when(F.arrays_overlap("grams", hashes), F.col("grams")))
    found = (_placed(rows).join(F.broadcast(places), "hash")
             .where((F.col("gram") == F.col("own_gram")) & (F.slice("words", F.col("at") + 1, F.col("gram")) == F.col("own_words"))))
    copy = ["doc_id", "text_key", "template", "label", "phrase", "grams"]
    diagonals = (found.groupBy(*copy, "own_gram", (F.col("at") - F.col("own_at")).alias("diagonal"))
                 .agg(F.size(F.collect_set("own_at")).alias("votes"), F.min("at").alias("first"), F.max("at").alias("last")))
    order = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    diagonals = diagonals.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(order))
    spans = diagonals.groupBy(*copy, "copy", "own_gram").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first_word"), F.max("last").alias("last"))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("grams"))
    return (spans.select("doc_id", "text_key", "label", "phrase", "first_word",
                         (F.col("last") + F.col("own_gram") - 1).alias("last_word"), share.alias("share"))
            .where(F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(MIN_SHARE)))


def license_report(documents: DataFrame) -> DataFrame:
    """Every document with its licences: word count, places of phrases, labels, and the largest
    share of a template that it holds (0 without any)."""
    spans = license_spans(documents)
    start = F.when(F.col("phrase"), F.col("first_word"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(labels), ",")

    found = spans.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.count_if("phrase").alias("n_base"), F.min(start).cast("long").alias("first_word"),
        F.max(start).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                            F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
    return (rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))
