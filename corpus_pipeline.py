"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as
Parquet and read again as the next one's ``docs``. All stages but the last keep the
columns of ``docs``. Rows are told apart by id and text, so repeated ids, missing ids and
further columns do no harm; a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.bpe import tokenizer_file
from topupflow.llm.bpe_codec import encode_texts
from topupflow.llm.decontamination import find_leaks
from topupflow.llm.jobs import scored_documents
from topupflow.llm.line_dedup import drop_shared_lines
from topupflow.llm.near_duplicates import near_duplicate_classes
from topupflow.session import new_work_dir, table_path

#: Documents that are likelier bad than good are rejected.
LEAST_SCORE = 0.5


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` whole, with the ``key`` that tells it apart and its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("key"), text.alias("text"))


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier does not reject."""
    rows = _keyed(docs)
    scores = scored_documents(spark, rows.select("key", "text"), spark.read.parquet(table_path(data_dir, "labels")), "key")
    rejected = scores.where(F.col("score") < LEAST_SCORE).select(F.col("doc").alias("key")).distinct()
    return rows.join(rejected, "key", "left_anti").select("row.*")


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out the lines that at least three documents share, except from the last of them."""
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("kept")), "n_chars": F.length("kept").cast("long")}
    return drop_shared_lines(docs).select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the smallest id."""
    rows = _keyed(docs)
    kept = near_duplicate_classes(rows.select("key", "text"), id_col="key").select(F.col("class_id").alias("key")).distinct()
    # With keys of one type, the join and the removal of repeated rows share one shuffle of the texts.
    rows = rows.select("row", F.col("key").cast(kept.schema["key"].dataType).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no item of the benchmark."""
    rows = _keyed(docs)
    leaks = find_leaks(rows.select("key", "text"), spark.read.parquet(table_path(data_dir, "benchmark")), id_col="key")
    return rows.join(leaks.select("key").distinct(), "key", "left_anti").select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document: ``doc_id``, ``n_tokens`` and ``token_ids`` (32-bit little-endian integers)."""
    encoded = encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole table of documents; what each one keeps is written to the shared folder."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
