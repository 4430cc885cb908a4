"""Keyed reports over recharge facts.

All of these are sums and counts, so Spark aggregates each input partition
before the shuffle (partial then final aggregate) and only one row per key and
task crosses the network: a hot day, hour or province costs no more than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _orders() -> F.Column:
    return F.count(F.lit(1)).alias("orders")


def _successes() -> F.Column:
    return F.sum("success").cast("bigint").alias("successes")


def _amount() -> F.Column:
    return F.sum("amount").cast("double").alias("amount")


def daily_overview(facts: DataFrame) -> DataFrame:
    """Per day: orders (failures included), successful amount, successes, total duration."""
    return facts.groupBy("day_key").agg(
        _orders(),
        _amount(),
        _successes(),
        F.sum("duration_ms").cast("bigint").alias("duration_ms"),
    )


def minute_orders(facts: DataFrame) -> DataFrame:
    """Per minute with any facts: the number of orders."""
    return facts.groupBy("minute_key").agg(_orders())


def hour_province_success_rate(facts: DataFrame) -> DataFrame:
    """Per hour and province: orders, successes and the unrounded success fraction."""
    return (
        facts.groupBy("hour_key", "province")
        .agg(_orders(), _successes())
        .withColumn("success_rate", F.col("successes") / F.col("orders"))
    )


def hour_province_failures(facts: DataFrame) -> DataFrame:
    """Per hour and province: orders minus successes, zero kept."""
    return (
        facts.groupBy("hour_key", "province")
        .agg(_orders(), _successes())
        .select("hour_key", "province", (F.col("orders") - F.col("successes")).alias("failures"))
    )


def hourly_revenue(facts: DataFrame) -> DataFrame:
    """Per hour with any facts: successful recharges and their amount."""
    return facts.groupBy("hour_key").agg(_successes(), _amount())


def province_daily_revenue(facts: DataFrame) -> DataFrame:
    """Per day and province: orders, successes and successful amount."""
    return facts.groupBy("day_key", "province").agg(_orders(), _successes(), _amount())


def daily_success_rate(facts: DataFrame) -> DataFrame:
    """Per day: orders, successes and the unrounded success fraction."""
    return (
        facts.groupBy("day_key")
        .agg(_orders(), _successes())
        .withColumn("success_rate", F.col("successes") / F.col("orders"))
    )


def failure_code_counts(details: DataFrame) -> DataFrame:
    """Per day and result code as sent: how many failed recharges carried it."""
    return (
        details.where(F.col("success") == 0)
        .groupBy("day_key", F.col("result_code"))
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def amount_distribution(facts: DataFrame) -> DataFrame:
    """Per day and amount: how many successful recharges there were of it."""
    return (
        facts.where(F.col("success") == 1)
        .groupBy("day_key", "amount")
        .agg(F.count(F.lit(1)).alias("recharges"))
    )


def province_hour_processing_time(facts: DataFrame) -> DataFrame:
    """Per hour and province: mean and maximum duration and how many were negative."""
    return facts.groupBy("hour_key", "province").agg(
        _orders(),
        F.avg("duration_ms").alias("avg_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.count(F.when(F.col("duration_ms") < 0, 1)).alias("negative_durations"),
    )


def processing_time_percentiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour: exact orders and approximate 50th, 95th and 99th duration percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially before the shuffle; its rank error is at most ``1/accuracy`` of
    the group size and it returns values that occur in the group.
    """
    qs = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        facts.groupBy("hour_key")
        .agg(_orders(), qs.alias("_q"))
        .select(
            "hour_key",
            "orders",
            F.get("_q", 0).cast("bigint").alias("p50_ms"),
            F.get("_q", 1).cast("bigint").alias("p95_ms"),
            F.get("_q", 2).cast("bigint").alias("p99_ms"),
        )
    )


def distinct_requests_per_day(details: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact orders and an estimate of distinct request ids (HyperLogLog++).

    The estimate never exceeds the exact order count.
    """
    return (
        details.groupBy("day_key")
        .agg(_orders(), F.approx_count_distinct("request_id", rsd).alias("_est"))
        .select("day_key", "orders", F.least("_est", "orders").cast("bigint").alias("distinct_requests"))
    )


def late_arrival_report(
    details: DataFrame, threshold_ms: int = 3_600_000, request_zone: str = "+08:00"
) -> DataFrame:
    """Per day: facts, those sent more than ``threshold_ms`` after their request, the worst lateness.

    Request times are local wall-clock time in ``request_zone``; the send
    timestamp is an instant.
    """
    from topupflow.operators.records import request_start_millis

    lateness = F.unix_millis("timestamp") - request_start_millis(F.col("request_id"), request_zone)
    return (
        details.select("day_key", lateness.alias("lateness_ms"))
        .groupBy("day_key")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.count(F.when(F.col("lateness_ms") > threshold_ms, 1)).alias("late_facts"),
            F.max("lateness_ms").alias("max_lateness_ms"),
        )
    )


def duplicate_request_report(details: DataFrame) -> DataFrame:
    """Request ids carried by two or more facts, with the first fact by (partition, offset).

    ``min`` over a (partition, offset) struct is a combinable aggregate, so a
    request id repeated on a third of all rows is still reduced map-side.
    """
    return (
        details.groupBy(F.col("request_id"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset")).alias("_first"))
        .where(F.col("copies") >= 2)
        .select(
            "request_id",
            "copies",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
        )
    )


def daily_overview_dedup(details: DataFrame) -> DataFrame:
    """Daily overview counting each request id once (its first fact by partition, offset)."""
    first = details.groupBy("request_id").agg(
        F.min(F.struct("partition", "offset", "day_key", "amount", "success", "duration_ms")).alias("f")
    )
    return daily_overview(first.select("f.*"))


def hour_over_hour_orders(facts: DataFrame) -> DataFrame:
    """Per hour with facts: orders, orders of the calendar hour before, and the change.

    Each hourly count is emitted twice by one ``explode``: as the hour's own
    orders and, under the following hour's key, as that hour's previous
    orders. A second aggregate lines them up; the facts are read once and no
    join is needed.
    """
    hourly = facts.groupBy("hour_key").agg(_orders())
    # Wall-clock hours without a zone: the session's own clock changes play no part.
    following = F.to_timestamp_ntz("hour_key", F.lit("yyyyMMddHH")) + F.expr("INTERVAL 1 HOUR")
    next_hour = F.regexp_replace(F.substring(following.cast("string"), 1, 13), "[- ]", "")
    zero = F.lit(0).cast("bigint")
    both = F.array(
        F.struct(F.col("hour_key").alias("h"), F.col("orders").alias("o"), zero.alias("p")),
        F.struct(next_hour.alias("h"), zero.alias("o"), F.col("orders").alias("p")),
    )
    return (
        hourly.select(F.explode(both).alias("x"))
        .groupBy(F.col("x.h").alias("hour_key"))
        .agg(F.sum("x.o").alias("orders"), F.sum("x.p").alias("prev_orders"))
        .where(F.col("orders") > 0)
        .select(
            "hour_key",
            F.col("orders").cast("bigint").alias("orders"),
            F.col("prev_orders").cast("bigint").alias("prev_orders"),
            (F.col("orders") - F.col("prev_orders")).cast("bigint").alias("change"),
        )
    )


def hour_province_rollup(facts: DataFrame) -> DataFrame:
    """Orders, successes, failures and amount at hour-province, hour, day and overall levels.

    Facts are first reduced to one row per (day, hour, province); the rollup
    then runs over that small table, so its row expansion never touches raw
    facts.
    """
    base = facts.groupBy("day_key", "hour_key", "province").agg(_orders(), _successes(), _amount())
    rolled = base.rollup("day_key", "hour_key", "province").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("successes").cast("bigint").alias("successes"),
        F.sum("amount").cast("double").alias("amount"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "hour_province")
        .when(F.col("_gid") == 1, "hour")
        .when(F.col("_gid") == 3, "day")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "day_key",
        "hour_key",
        "province",
        "orders",
        "successes",
        (F.col("orders") - F.col("successes")).alias("failures"),
        "amount",
    )


def province_daily_success_trend(facts: DataFrame) -> DataFrame:
    """Per province and day: orders, success rate and its change from the calendar day before.

    A province whose rate drops day over day points at a failing payment or
    notification gateway. Each (province, day) total is emitted by one
    ``explode`` both as itself and, under the next day's key, as that day's
    previous totals; a second aggregate lines them up without a join.
    ``prev_success_rate`` and ``change`` are null when the province had no
    facts the day before.
    """
    daily = facts.groupBy("province", "day_key").agg(_orders(), _successes())
    next_day = F.date_format(F.date_add(F.to_date("day_key", "yyyyMMdd"), 1), "yyyyMMdd")
    none = F.lit(None).cast("bigint")
    both = F.array(
        F.struct(F.col("day_key").alias("d"), F.col("orders").alias("o"), F.col("successes").alias("s"),
                 none.alias("po"), none.alias("ps")),
        F.struct(next_day.alias("d"), none.alias("o"), none.alias("s"),
                 F.col("orders").alias("po"), F.col("successes").alias("ps")),
    )
    lined = (
        daily.select("province", F.explode(both).alias("x"))
        .groupBy("province", F.col("x.d").alias("day_key"))
        .agg(
            F.max("x.o").alias("orders"),
            F.max("x.s").alias("successes"),
            F.max("x.po").alias("prev_orders"),
            F.max("x.ps").alias("prev_successes"),
        )
    )
    rate = F.col("successes") / F.col("orders")
    prev_rate = F.col("prev_successes") / F.col("prev_orders")
    return lined.where(F.col("orders").isNotNull()).select(
        "day_key",
        "province",
        F.col("orders").cast("bigint").alias("orders"),
        rate.alias("success_rate"),
        prev_rate.alias("prev_success_rate"),
        (rate - prev_rate).alias("change"),
    )


def hourly_failure_code_share(details: DataFrame) -> DataFrame:
    """Per hour and result code of failed recharges: failures and their share of the hour's failures.

    Failures are counted per (hour, code) first; the hour total is then a
    window sum over those few rows per hour, never over raw facts.
    """
    counts = (
        details.where(F.col("success") == 0)
        .groupBy("hour_key", "result_code")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    hour_total = F.sum("failures").over(Window.partitionBy("hour_key"))
    return counts.select(
        "hour_key", "result_code", "failures", (F.col("failures") / hour_total).alias("share")
    )
