"""Running report totals over the topic stream, kept in Spark state.

Each report is a streaming ``groupBy().agg()`` in update mode with no
watermark: an event of any lateness updates its own bucket, and nothing is
dropped. The key space stays bounded anyway (per day at most one day key,
1,440 minutes and 24 x provinces hour keys), so the state grows with the
calendar, not with the event count. Sums are combined per task before the
state store, so a hot bucket costs no extra shuffle volume.

Every micro-batch's updated totals go to a Parquet table one partition per
batch (replay-safe); :func:`latest_totals` reads the current value of each key.
The hourly ranking is derived from hour-and-province totals kept the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topupflow.operators import ranking
from topupflow.sinks.batch_table import latest_per_key, read_batches, write_batch
from topupflow.streaming.start import start_query

# Key and value columns of each running report.
REPORTS = {
    "daily": (("day_key",), ("orders", "amount", "successes")),
    "minute": (("minute_key",), ("orders",)),
    "hour_province_failures": (("hour_key", "province"), ("failures",)),
    "hourly_revenue": (("hour_key",), ("successes", "amount")),
    "hour_province": (("hour_key", "province"), ("orders", "successes")),
}

_TYPES = {
    "day_key": T.StringType(),
    "minute_key": T.StringType(),
    "hour_key": T.StringType(),
    "province": T.StringType(),
    "orders": T.LongType(),
    "successes": T.LongType(),
    "failures": T.LongType(),
    "amount": T.DoubleType(),
}


def report_schema(report: str) -> T.StructType:
    keys, values = REPORTS[report]
    return T.StructType([T.StructField(c, _TYPES[c]) for c in keys + values])


def running_aggregate(facts: DataFrame, report: str) -> DataFrame:
    """The streaming aggregate behind ``report`` (one of :data:`REPORTS`)."""
    orders = F.count(F.lit(1)).alias("orders")
    successes = F.sum("success").cast("bigint").alias("successes")
    amount = F.sum("amount").cast("double").alias("amount")
    if report == "daily":
        return facts.groupBy("day_key").agg(orders, amount, successes)
    if report == "minute":
        return facts.groupBy("minute_key").agg(orders)
    if report == "hour_province_failures":
        return facts.groupBy("hour_key", "province").agg(
            (F.count(F.lit(1)) - F.sum("success")).cast("bigint").alias("failures")
        )
    if report == "hourly_revenue":
        return facts.groupBy("hour_key").agg(successes, amount)
    if report == "hour_province":
        return facts.groupBy("hour_key", "province").agg(orders, successes)
    raise ValueError(f"unknown report {report!r}")


def start_running_totals(
    facts: DataFrame,
    report: str,
    sink_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``report`` totals and writes each batch's updates to ``sink_dir``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: every 10
    seconds). The query resumes from ``checkpoint_dir`` after a stop.
    """
    columns = [f.name for f in report_schema(report).fields]
    keys, values = REPORTS[report]

    def write_updates(updates: DataFrame, batch_id: int) -> None:
        write_batch(updates.select(*columns), sink_dir, batch_id, lambda rows: latest_per_key(rows, list(keys), list(values)))

    writer = (
        running_aggregate(facts, report)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_updates)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return start_query(facts.sparkSession, writer)


def latest_totals(spark: SparkSession, sink_dir: str, report: str) -> DataFrame:
    """The current total of every key: its row from the latest batch that updated it.

    A query under a new checkpoint starts its totals at nothing, so the totals of
    all queries that wrote to ``sink_dir`` are added up.
    """
    keys, values = REPORTS[report]
    latest = latest_per_key(read_batches(spark, sink_dir, report_schema(report)), list(keys), list(values))
    return latest.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def read_hourly_ranking(spark: SparkSession, sink_dir: str, k: int = 10, direction: str = "top") -> DataFrame:
    """The current ranking of every hour, from the running totals of the report ``hour_province``.

    Totals are as many as there are hours and provinces, so ranking them when they are
    read costs little, and late events count in their hour's ranking at once.
    """
    return ranking.rank_provinces(latest_totals(spark, sink_dir, "hour_province"), k, direction)
