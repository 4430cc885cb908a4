"""Hourly revenue posted to the books: figures that never change once posted.

An hour is posted one hour after it ends. What arrives later is a correction, posted when
the hour in which it arrived has ended. The stream brings records in the order of their
send times, so once a record of a later hour arrives, earlier hours are complete.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topupflow.functions.timefmt import compact_epoch_millis
from topupflow.sinks.batch_table import read_batches, write_batch

KEYS = ["hour_key", "posted_hour"]
SCHEMA = T.StructType([T.StructField("hour_key", T.StringType()), T.StructField("posted_hour", T.StringType()), T.StructField("successes", T.LongType()), T.StructField("amount", T.DoubleType())])
HOUR_MS = 3_600_000


def _hour_text(hours: Column) -> Column:
    """Hours since 1970 as ``yyyyMMddHH``."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / 24).cast("int"))
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lpad(F.pmod(hours, F.lit(24)).cast("string"), 2, "0"))


def _added(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.sum("successes").alias("successes"), F.sum("amount").alias("amount"))


def revenue_by_posting(facts: DataFrame, offset_hours: int = 8) -> DataFrame:
    """Successes and amount per hour and the hour in which they are posted, from facts with their send ``timestamp``."""
    next_hour = F.floor(compact_epoch_millis(F.concat("hour_key", F.lit("0000000"))) / HOUR_MS) + 1
    arrived = F.floor(F.unix_millis("timestamp") / HOUR_MS) + offset_hours
    posted = _hour_text(F.greatest(next_hour, arrived)).alias("posted_hour")
    return _added(facts.select("hour_key", posted, F.col("success").alias("successes"), "amount"))


class RevenueBooks:
    """Sums that are still open and rows that are posted, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.sums, self.postings = spark, os.path.join(root, "sums"), os.path.join(root, "posted")

    def add_batch(self, facts: DataFrame, batch_id: int) -> None:
        """Add a batch to the sums, and post what its last record shows to be complete."""
        write_batch(revenue_by_posting(facts).select(*SCHEMA.fieldNames()), self.sums, batch_id, _added)
        now = facts.agg(_hour_text(F.floor(F.unix_millis(F.max("timestamp")) / HOUR_MS) + 8)).first()[0]
        # A replayed batch posts again what it posted at its first attempt.
        before = read_batches(self.spark, self.postings, SCHEMA).where(F.col("batch_id") < batch_id)
        complete = _added(read_batches(self.spark, self.sums, SCHEMA)).where(F.col("posted_hour") < F.lit(now))
        write_batch(complete.join(before, KEYS, "left_anti").select(*SCHEMA.fieldNames()), self.postings, batch_id)

    def start(self, facts: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        """Keep the books from a stream of facts; a stopped query goes on from ``checkpoint_dir``."""
        writer = facts.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(self.add_batch)
        return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()

    def posted(self) -> DataFrame:
        """Rows that will not change."""
        return read_batches(self.spark, self.postings, SCHEMA).select(*SCHEMA.fieldNames())

    def open(self) -> DataFrame:
        """Rows whose posting hour has not ended, as they stand."""
        return _added(read_batches(self.spark, self.sums, SCHEMA)).join(self.posted(), KEYS, "left_anti").select(*SCHEMA.fieldNames())
