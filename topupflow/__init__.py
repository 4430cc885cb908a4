"""Recharge (account top-up) notification analytics on Spark.

The library turns raw message-topic records of a top-up service into validated
fact rows and reports on them: per day, hour and minute orders, revenue,
failures, success rates and processing time, hourly province rankings, counter
and ranking-table outputs that are safe to replay, and Structured Streaming
jobs that keep running totals across micro-batches.

Every operator is a ``DataFrame -> DataFrame`` function over built-in Spark
expressions, so the same code serves batch backfills and streaming
micro-batches.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
