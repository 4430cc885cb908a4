"""Stored consumer positions: a hash per consumer group of ``<topic>-<partition>`` to next offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.schemas import OFFSET_LEDGER_SCHEMA

_FIELD = r"(?s)\A(.*)-([0-9]+)\z"


def read_offset_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored ledger ``(group_id, field, value)``."""
    return spark.read.schema(OFFSET_LEDGER_SCHEMA).parquet(path)


def ledger_parse(ledger: DataFrame) -> DataFrame:
    """``group_id, topic, partition, next_offset`` per stored entry.

    Topics contain hyphens, so the field splits at its last hyphen. A field
    without a trailing ``-<digits>`` or a value that is not a whole number
    fails the job rather than silently re-reading or skipping a partition.
    """
    good = F.col("field").rlike(_FIELD) & F.col("value").rlike(r"\A-?[0-9]+\z")
    checked = ledger.where(
        F.when(
            ~F.coalesce(good, F.lit(False)),
            F.raise_error(
                F.concat(
                    F.lit("malformed offset ledger entry: "),
                    F.coalesce(F.col("field"), F.lit("<null>")),
                    F.lit(" = "),
                    F.coalesce(F.col("value"), F.lit("<null>")),
                )
            ),
        ).otherwise(F.lit(True))
    )
    return checked.select(
        "group_id",
        F.regexp_extract("field", _FIELD, 1).alias("topic"),
        F.regexp_extract("field", _FIELD, 2).cast("int").alias("partition"),
        F.col("value").cast("bigint").alias("next_offset"),
    ).dropDuplicates(["group_id", "topic", "partition"])
