"""The recharge topic as a table of records.

A stored log holds what a consumer received: topic, partition, offset, send
time, key and text value. A record delivered twice appears twice with the same
(topic, partition, offset); those rows are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.operators.lookup import broadcast_if_small
from topupflow.schemas import DEFAULT_TOPIC, LOG_SCHEMA


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored log with its declared schema (no inference)."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def topic_records(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records of one topic, each (partition, offset) once.

    The topic filter reaches the Parquet scan. Repeated deliveries of a
    position are copies of one record, so they collapse in a hash ``distinct``.
    """
    return (
        log.where(F.col("topic") == topic)
        .select("topic", "partition", "offset", "timestamp", "value")
        .distinct()
    )


def resume_from_ledger(
    log: DataFrame,
    parsed_ledger: DataFrame,
    group_id: str,
    topic: str = DEFAULT_TOPIC,
    max_ledger_rows: int = 1_000_000,
) -> DataFrame:
    """Records at or after each partition's stored next offset for ``group_id``.

    Partitions without a stored position are read from the start. Ledger
    entries of other topics or of partitions without records add nothing.
    The ledger holds one row per partition, so it is broadcast once its row
    count is checked.
    """
    starts = parsed_ledger.where(
        (F.col("group_id") == group_id) & (F.col("topic") == topic)
    ).select("partition", F.col("next_offset").alias("_start"))
    records = log.where(F.col("topic") == topic).select(
        "partition", "offset", "timestamp", "value"
    )
    joined = records.join(broadcast_if_small(starts, max_ledger_rows), "partition", "left")
    return (
        joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
        .drop("_start")
        .distinct()
    )
