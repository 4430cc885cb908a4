"""Consumer positions: end offsets of a run, ledger merges and lag per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.operators.lookup import broadcast_if_small
from topupflow.schemas import DEFAULT_TOPIC


def end_offsets(records: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """``topic, partition, until_offset``: the largest offset + 1 per partition.

    Bad records and other services count: a position is consumed whatever its
    content. ``max`` is combinable, so a partition holding most of the log is
    still reduced map-side.
    """
    src = records.where(F.col("topic") == topic) if topic else records
    return src.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("until_offset"))


def merge_ledger(run_ends: DataFrame, parsed_ledger: DataFrame, group_id: str) -> DataFrame:
    """A group's stored positions merged with a run's end offsets; the larger wins.

    ``run_ends`` is ``topic, partition, until_offset``. Stored entries the run
    did not touch keep their value; partitions new to the group are added.
    """
    stored = parsed_ledger.where(F.col("group_id") == group_id).select(
        "topic", "partition", F.col("next_offset").alias("stored")
    )
    return run_ends.join(stored, ["topic", "partition"], "full_outer").select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        F.greatest("until_offset", "stored").cast("bigint").alias("until_offset"),
    )


def offset_ledger_update(
    records: DataFrame, parsed_ledger: DataFrame, group_id: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """The group's positions after a run over ``records``, merged with its stored ledger."""
    return merge_ledger(end_offsets(records, topic), parsed_ledger, group_id)


def partition_lag(records: DataFrame, parsed_ledger: DataFrame, group_id: str) -> DataFrame:
    """Per (topic, partition) in the log or the group's ledger: stored offset, end offset, pending.

    ``pending`` counts distinct offsets at or after the stored offset (all of
    them when nothing is stored). Positions are deduplicated first; the
    ledger, one row per partition, is broadcast after its size check.
    """
    stored = parsed_ledger.where(F.col("group_id") == group_id).select(
        "topic", "partition", F.col("next_offset").alias("stored_offset")
    )
    positions = records.select("topic", "partition", "offset").distinct()
    with_start = positions.join(broadcast_if_small(stored), ["topic", "partition"], "left")
    per_partition = with_start.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.count(
            F.when(F.col("stored_offset").isNull() | (F.col("offset") >= F.col("stored_offset")), 1)
        ).alias("pending"),
    )
    return per_partition.join(stored, ["topic", "partition"], "full_outer").select(
        "topic",
        "partition",
        F.col("stored_offset").cast("bigint").alias("stored_offset"),
        F.col("end_offset").cast("bigint").alias("end_offset"),
        F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
    )
