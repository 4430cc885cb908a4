"""Named batch jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder holding the deployment's tables as
``<name>.parquet``. The jobs are thin: they wire stored tables to the
operators in :mod:`topupflow.operators`, which hold the logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.operators import counters, facts, offsets, ranking, records, reports, sketches, timelines, toplists
from topupflow.plans.inputs import RechargeInputs
from topupflow.session import new_work_dir
from topupflow.sources import counters as counter_source
from topupflow.sources import log as log_source
from topupflow.sources import province

# The consumer group whose stored positions the offset jobs read and update.
REPORT_GROUP = "topup-report"


def _once(df: DataFrame) -> DataFrame:
    """Each (partition, offset) once.

    Repeated deliveries of a position are copies of one record, so rows of a
    projection that includes partition and offset are identical and a hash
    ``distinct`` removes them.
    """
    return df.distinct()


# --- sources ---------------------------------------------------------------


def load_province_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province file as a ``province_code -> province`` dimension."""
    return RechargeInputs(spark, data_dir).dim


def province_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province codes defined on several lines, with winning and stale names."""
    return province.province_code_conflicts(RechargeInputs(spark, data_dir).province_lines)


def log_topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recharge topic's records, each position once."""
    return log_source.topic_records(RechargeInputs(spark, data_dir).log)


def ledger_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored consumer positions as group, topic, partition, next offset."""
    return RechargeInputs(spark, data_dir).parsed_ledger


def resume_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records at or after the report group's stored position, per partition."""
    inp = RechargeInputs(spark, data_dir)
    return log_source.resume_from_ledger(inp.log, inp.parsed_ledger, REPORT_GROUP)


def counter_store_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily counters as one report row per day."""
    return counter_source.counter_store_daily_view(RechargeInputs(spark, data_dir).counter_store)


# --- per-record steps ------------------------------------------------------


def parse_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's six report fields as text, with a parsed flag."""
    return _once(RechargeInputs(spark, data_dir).parsed.select("partition", "offset", "parsed", *records.REPORT_FIELDS))


def filter_recharge_notify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recharge notifications only, fields unchanged."""
    return _once(RechargeInputs(spark, data_dir).notifications.select("partition", "offset", *records.REPORT_FIELDS))


def classify_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success flag and success-only amount per notification."""
    return _once(records.classify_outcome(RechargeInputs(spark, data_dir).notifications))


def recharge_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed request-to-notification milliseconds per notification."""
    return _once(records.recharge_duration(RechargeInputs(spark, data_dir).notifications))


def time_bucket_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, hour and minute keys by request time per notification."""
    return _once(records.time_bucket_keys(RechargeInputs(spark, data_dir).notifications))


def join_province_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province name of each notification's code, null on a miss."""
    inp = RechargeInputs(spark, data_dir)
    return _once(records.province_lookup(inp.notifications, inp.dim))


def recharge_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One validated fact per recharge notification."""
    return RechargeInputs(spark, data_dir).facts


def validate_recharge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected record with its first reason to a quarantine table, and return the table."""
    folder = new_work_dir(spark, "quarantine")
    facts.rejected_records(RechargeInputs(spark, data_dir).classified).write.parquet(f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/rejected")


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records were rejected for each reason."""
    rejected = facts.rejected_records(RechargeInputs(spark, data_dir).classified)
    return rejected.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("records"))


# --- reports ---------------------------------------------------------------


def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: orders, successful amount, successes, total duration."""
    return reports.daily_overview(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "amount", "success", "duration_ms")
    )


def minute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute: orders, failures included."""
    return reports.minute_orders(RechargeInputs(spark, data_dir).unique_facts("minute_key"))


def hour_province_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and province: failed recharges, zeros kept."""
    return reports.hour_province_failures(
        RechargeInputs(spark, data_dir).unique_facts("hour_key", "province", "success")
    )


def hour_province_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and province: orders, successes, unrounded success fraction."""
    return reports.hour_province_success_rate(
        RechargeInputs(spark, data_dir).unique_facts("hour_key", "province", "success")
    )


def hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: successful recharges and their amount."""
    return reports.hourly_revenue(RechargeInputs(spark, data_dir).unique_facts("hour_key", "success", "amount"))


def province_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and province: orders, successes, successful amount."""
    return reports.province_daily_revenue(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "province", "success", "amount")
    )


def daily_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: orders, successes, unrounded success fraction."""
    return reports.daily_success_rate(RechargeInputs(spark, data_dir).unique_facts("day_key", "success"))


def failure_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and result code: failed recharges."""
    return reports.failure_code_counts(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "success", "result_code")
    )


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and amount: successful recharges."""
    return reports.amount_distribution(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "success", "amount")
    )


def province_hour_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and province: mean and max duration, negative durations."""
    return reports.province_hour_processing_time(
        RechargeInputs(spark, data_dir).unique_facts("hour_key", "province", "duration_ms")
    )


def processing_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: approximate 50th, 95th, 99th duration percentiles."""
    return reports.processing_time_percentiles(
        RechargeInputs(spark, data_dir).unique_facts("hour_key", "duration_ms")
    )


def distinct_requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: orders and approximate distinct request ids."""
    return reports.distinct_requests_per_day(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "request_id")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: facts sent over an hour after their request, and the worst delay."""
    return reports.late_arrival_report(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "request_id", "timestamp")
    )


def duplicate_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids counted on several facts, with their first position."""
    return reports.duplicate_request_report(RechargeInputs(spark, data_dir).unique_facts("request_id"))


def daily_overview_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily overview counting each request id once."""
    return reports.daily_overview_dedup(
        RechargeInputs(spark, data_dir).unique_facts(
            "request_id", "day_key", "amount", "success", "duration_ms"
        )
    )


def hour_over_hour_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: orders and the change from the calendar hour before."""
    return reports.hour_over_hour_orders(RechargeInputs(spark, data_dir).unique_facts("hour_key"))


def hour_province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, successes, failures, amount at hour-province, hour, day and total levels."""
    return reports.hour_province_rollup(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "hour_key", "province", "success", "amount")
    )


def peak_minute_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the busiest minute."""
    return toplists.peak_minute_per_day(minute_orders(spark, data_dir))


def daily_province_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: provinces ranked by successful amount."""
    return toplists.daily_province_rank(province_daily_revenue(spark, data_dir))


def slowest_recharges_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the five slowest recharges."""
    return toplists.slowest_recharges_per_day(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "province", "duration_ms")
    )


def province_daily_success_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and day: success rate and its change from the day before."""
    return reports.province_daily_success_trend(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "province", "success")
    )


def hourly_failure_code_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and failure code: failures and their share of the hour's failures."""
    return reports.hourly_failure_code_share(
        RechargeInputs(spark, data_dir).unique_facts("hour_key", "success", "result_code")
    )


def peak_recharges_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the most recharges in flight at the same moment, to size the gateway."""
    return timelines.peak_recharges_in_flight(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "request_id", "duration_ms")
    )


def province_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and province: the longest run of failures, to locate gateway outages."""
    return timelines.province_failure_streaks(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "province", "success", "request_id")
    )


def daily_overview_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and arrival day: the day's totals as known then, to tell when a day can be closed."""
    return timelines.daily_overview_restatements(
        RechargeInputs(spark, data_dir).unique_facts("day_key", "success", "amount", "timestamp")
    )


def unusual_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute with its orders, the usual number at that time of day, and whether it stands out."""
    return timelines.unusual_minutes(minute_orders(spark, data_dir))


def processing_time_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of processing time for days and provinces, from hourly sketches that are stored first."""
    folder = new_work_dir(spark, "sketches") + "/hourly"
    facts_once = RechargeInputs(spark, data_dir).unique_facts("hour_key", "province", "duration_ms")
    sketches.hourly_sketches(facts_once).write.parquet(folder)
    return sketches.percentiles_from_sketches(spark.read.parquet(folder))


# --- rankings --------------------------------------------------------------


def top_provinces_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the ten provinces with the most orders, rate to one decimal."""
    return ranking.top_provinces_per_hour(hour_province_success_rate(spark, data_dir))


def bottom_provinces_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the ten provinces with the fewest orders, rate unrounded."""
    return ranking.bottom_provinces_per_hour(hour_province_success_rate(spark, data_dir))


def ranking_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the top-ten ranking as an ordered list."""
    return ranking.ranking_list(top_provinces_per_hour(spark, data_dir))


def ranking_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: the ranking in the 21-column table layout."""
    return ranking.ranking_wide_rows(ranking_list(spark, data_dir))


def ranking_table_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ranking table as one row per stored row and position."""
    return ranking.ranking_table_exploded(RechargeInputs(spark, data_dir).hour_ranking)


# --- counters and offsets --------------------------------------------------


def counter_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, minute and failure counters as key/field/value rows."""
    return counters.counter_layout(RechargeInputs(spark, data_dir).facts)


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versus recomputed counters for the days both cover."""
    inp = RechargeInputs(spark, data_dir)
    stored = counter_source.stored_counters(inp.counter_store)
    return counters.counter_reconciliation(stored, counters.counter_layout(inp.facts))


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: the report group's stored offset, end offset and pending records."""
    inp = RechargeInputs(spark, data_dir)
    return offsets.partition_lag(inp.log, inp.parsed_ledger, REPORT_GROUP)
