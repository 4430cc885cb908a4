"""Reports that follow recharges through time: peaks, streaks, restatements and unusual minutes.

An order in time normally means sorting, and a busy day or province would be sorted by
one task. Here time is cut into short slices instead. Sums over the slices before give
each slice its starting point, so only the rows of one slice are sorted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.operators.records import request_start_millis
from topupflow.session import checkpoint_root


def _once(rows: DataFrame) -> DataFrame:
    """Store rows that are read several times, so that the log behind them is read once."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def running_sum(rows: DataFrame, value: str, within: list[str], time_slice: str, order: list[str]) -> DataFrame:
    """``rows`` with the sum of ``value`` up to and including each row, as ``running``.

    Sums start anew for each value of ``within``. ``time_slice`` must rise with ``order``.
    """
    rows = _once(rows)
    sums = rows.groupBy(*within, time_slice).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*within).orderBy(time_slice).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*within, time_slice, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*within, time_slice).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(before, [*within, time_slice]).withColumn("running", F.col("_before") + F.sum(value).over(inside)).drop("_before")


def peak_recharges_in_flight(details: DataFrame) -> DataFrame:
    """Per day, the most recharges in flight at one moment and the first such moment: ``day_key, peak, peak_time``.

    ``details`` has ``day_key``, ``request_id`` and ``duration_ms``. A recharge is in flight
    from its request until just before its notification, also past midnight. The number
    only rises when one starts, so the first moment of a peak is a start or a midnight.
    """
    start, day_ms = request_start_millis(F.col("request_id")), 86_400_000
    flies = F.col("duration_ms") > 0
    midnight = F.floor(start / day_ms) * day_ms
    moment = lambda time, change, text, own: F.struct(time.alias("time"), F.lit(change).cast("long").alias("change"), text.alias("text"), F.lit(own).cast("long").alias("own"))
    nothing = F.lit(None).cast("string")
    # Every fact also names its day's midnight, where recharges of the day before may still be in flight.
    moments = F.array(
        moment(midnight, 0, F.concat("day_key", F.lit("000000000")), 1),
        moment(F.when(flies, start), 1, F.substring("request_id", 1, 17), 0),
        moment(F.when(flies, start + F.col("duration_ms")), -1, nothing, 0),
    )
    each = details.select(F.explode(moments).alias("m")).select("m.*").where("time IS NOT NULL")
    changes = each.groupBy("time").agg(F.sum("change").alias("change"), F.max("text").alias("text"), F.sum("own").alias("own"))
    changes = changes.withColumn("minute", F.floor(F.col("time") / 60_000))
    level = running_sum(changes, "change", [], "minute", ["time"])
    best = F.max(F.struct(F.col("running").alias("peak"), (-F.col("time")).alias("earliest"), "text"))
    days = level.groupBy(F.floor(F.col("time") / day_ms).alias("day")).agg(best.alias("best"), F.sum("own").alias("own"), F.min_by("text", "time").alias("first"))
    return days.where("own > 0").select(
        F.substring("first", 1, 8).alias("day_key"),
        F.col("best.peak").alias("peak"),
        F.when(F.col("best.peak") > 0, F.col("best.text")).alias("peak_time"),
    )


def province_failure_streaks(details: DataFrame) -> DataFrame:
    """Per day and province, the longest run of failed recharges: ``day_key, province, failures, start_time, end_time``.

    Recharges follow each other by request time, then partition and offset. A streak is
    named by the number of successes before it, which needs no task to see a whole day. Of
    equally long streaks the first counts.
    """
    rows = details.select("day_key", "province", "success", "partition", "offset", F.substring("request_id", 1, 17).alias("time"), F.substring("request_id", 1, 14).alias("second"))
    counted = running_sum(rows, "success", ["day_key", "province"], "second", ["time", "partition", "offset"])
    streaks = counted.where("success = 0").groupBy("day_key", "province", "running").agg(F.count("*").alias("failures"), F.min("time").alias("start_time"), F.max("time").alias("end_time"))
    longest = F.min(F.struct((-F.col("failures")).alias("less"), "running", "start_time", "end_time")).alias("s")
    return streaks.groupBy("day_key", "province").agg(longest).select("day_key", "province", (-F.col("s.less")).alias("failures"), "s.start_time", "s.end_time")


def arrival_day(timestamp, offset_hours: int = 8):
    """The calendar day of an instant, as ``yyyyMMdd``, that many hours ahead of UTC."""
    days = F.floor((F.unix_millis(timestamp) + offset_hours * 3_600_000) / 86_400_000).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyyMMdd")


def daily_overview_restatements(details: DataFrame) -> DataFrame:
    """Each request day's totals as known at the end of every day on which some of it arrived.

    Returns ``day_key, arrival_day, new_orders, orders, successes, amount``. The last row of
    a day is its final overview.
    """
    arrived = details.groupBy("day_key", arrival_day(F.col("timestamp")).alias("arrival_day")).agg(
        F.count("*").alias("new_orders"), F.sum("success").alias("successes"), F.sum("amount").alias("amount")
    )
    known = Window.partitionBy("day_key").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(source).over(known).alias(name) for source, name in (("new_orders", "orders"), ("successes", "successes"), ("amount", "amount"))]
    return arrived.select("day_key", "arrival_day", "new_orders", *totals)


def unusual_minutes(minute_orders: DataFrame, times: float = 5.0) -> DataFrame:
    """Every minute of each day that has recharges, and whether its number is unusual for that time of day.

    The usual number is the median over all days, minutes without recharges included, and
    the spread is the median distance from it, so single outages or surges change neither.
    Returns ``minute_key, orders, usual_orders, spread, unusual``.
    """
    minute_orders = _once(minute_orders)
    minute = F.explode(F.sequence(F.lit(0), F.lit(1439)))
    days = minute_orders.select(F.substring("minute_key", 1, 8).alias("day_key")).distinct().select("day_key", minute.alias("minute"))
    two = lambda n: F.lpad(F.floor(n).cast("string"), 2, "0")
    calendar = days.select("minute", F.concat("day_key", two(F.col("minute") / 60), two(F.col("minute") % 60)).alias("minute_key"))
    filled = calendar.join(minute_orders, "minute_key", "left").withColumn("orders", F.coalesce("orders", F.lit(0)).cast("long"))
    same_time = Window.partitionBy("minute")
    usual = filled.withColumn("usual_orders", F.median("orders").over(same_time))
    distance = F.abs(F.col("orders") - F.col("usual_orders"))
    spread = usual.withColumn("distance", distance).withColumn("spread", F.median("distance").over(same_time))
    return spread.select("minute_key", "orders", "usual_orders", "spread", (F.col("distance") > times * F.greatest("spread", F.lit(1.0))).alias("unusual"))
