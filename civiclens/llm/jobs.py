"""Corpus jobs: one function per output, each taking ``(spark, base_dir)``.

``base_dir`` holds ``documents.parquet`` and, for the classifiers, ``labels.parquet``.  Each job
runs its operator over whole tables and whole texts and returns one row per document (or piece).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.fingerprints import compare_neighbours
from civiclens.llm.language_model import learn_language, score_texts
from civiclens.llm.languages import learn_languages, tell_languages
from civiclens.llm.licenses import license_report
from civiclens.llm.line_dedup import drop_lines, line_bitmaps
from civiclens.llm.mixing import mix
from civiclens.llm.near_duplicates import near_duplicates
from civiclens.llm.packing import pack, token_pieces
from civiclens.llm.quality_ranking import learn_quality, score_quality
from civiclens.llm.quality_rules import judge
from civiclens.llm.storage import stored
from civiclens.llm.toxicity import learn_toxicity, score_toxicity
from civiclens.sources.tables import table_path


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def _fold(parts: int) -> Column:
    """Fold of a document, from its id alone; a document without an id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity score; labels of fold 2 of 4 are held out from the fit."""
    documents, labels = _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")
    model = learn_toxicity(documents, labels.where(_fold(4) != 2))
    return score_toxicity(documents, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score; labels of fold 0 of 5 are held out from the fit."""
    documents, labels = _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")
    model = learn_quality(documents, labels.where(_fold(5) != 0))
    return score_quality(documents, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's rule counts and whether it stays."""
    verdicts = judge(_read(spark, base_dir, "documents"))
    return verdicts.select(F.col("document.doc_id").alias("doc_id"), *verdicts.columns[1:])


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mix(_read(spark, base_dir, "documents")).select(
        F.col("document.doc_id").alias("doc_id"), "size", "source_size", "target", "taken")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's licence phrases and labels."""
    return license_report(_read(spark, base_dir, "documents"))


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines every document loses as copies, and the hash of what is left."""
    documents = _read(spark, base_dir, "documents")
    return drop_lines(documents, line_bitmaps(documents)).select(
        F.col("document.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    pieces = token_pieces(_read(spark, base_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near copies, and whether it stays as the group's only one."""
    return near_duplicates(_read(spark, base_dir, "documents"))


def text_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, and how an edit and the next document compare with it."""
    return compare_neighbours(_read(spark, base_dir, "documents"))


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability; the model learns from all but fold 2 of 7."""
    documents = _read(spark, base_dir, "documents")
    model = learn_language(documents.where(_fold(7) != 2))
    return score_texts(documents, model).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language by its letters; fold 1 of 3 is held out from the fit."""
    documents = _read(spark, base_dir, "documents")
    told = tell_languages(documents, learn_languages(documents.where(_fold(3) != 1)))
    return told.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")
