"""The corpus operators as jobs over stored tables.

Each job takes a session and the folder that holds the tables as ``<name>.parquet``,
reads its whole tables, and returns one result.
"""

from __future__ import annotations


import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.bpe import tokenizer_file
from topupflow.llm.bpe_codec import round_trip
from topupflow.llm.decontamination import find_leaks
from topupflow.llm.fingerprints import compare_in_order
from topupflow.llm.language_model import fit_language_model, score_texts
from topupflow.llm.licences import scan_licences
from topupflow.llm.line_dedup import drop_shared_lines
from topupflow.llm.near_duplicates import near_duplicate_classes
from topupflow.llm.passages import remove_repeated_passages
from topupflow.llm.pseudonyms import pseudonymise
from topupflow.llm.quality import fit_quality, score_quality, text_statistics
from topupflow.llm.token_counts import count_tokens
from topupflow.session import new_work_dir, table_path

#: Texts with more tokens than this do not fit the model's context.
CONTEXT_TOKENS = 1024
#: Documents with at least this score count as good.
GOOD = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document states, if any."""
    return scan_licences(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, compared with each other and the next document."""
    return compare_in_order(_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format.

    The key comes from the environment variable PSEUDONYM_KEY; without one a fresh key
    links values within this run only.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    return pseudonymise(_table(spark, data_dir, "documents"), key)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode it again, as digests."""
    return round_trip(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the model's context."""
    counts = count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is by a language model of the others, with a fifth held out to judge it."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return score_texts(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.n_tokens).cast("long")})


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that at least three documents share."""
    kept = drop_shared_lines(_table(spark, data_dir, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """``doc`` (the column ``key_col``), ``score`` and ``held_out`` for every row of ``docs``.

    Learns from labelled documents, except for the quarter set aside to judge the scores.
    """
    work = new_work_dir(spark, "quality") + "/statistics"
    text_statistics(docs, key_col).write.parquet(work)  # read by the fit and by the scoring
    stats = spark.read.parquet(work)
    doc_id = F.col("doc" if key_col == "doc_id" else "doc.doc_id")
    held_out = F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
    labelled = labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label"))
    model = fit_quality(stats.where(~held_out).join(labelled, doc_id == F.col("labelled_id")))
    return score_quality(stats, model).withColumn("held_out", F.coalesce(held_out, F.lit(False)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document and whether it counts as good."""
    scores = scored_documents(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return scores.select(F.col("doc").alias("doc_id"), "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
