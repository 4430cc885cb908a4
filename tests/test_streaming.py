"""Streaming: running totals across a restart, the report application, handler chains."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from topupflow.operators import facts, offsets, reports
from topupflow.plans import io_jobs, jobs
from topupflow.plans.inputs import RechargeInputs
from topupflow.sinks import batch_table
from topupflow.streaming import totals
from topupflow.sources.counters import stored_counters
from topupflow.streaming.source import file_log_stream, stage_topic_files

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
RUN_TO_END = {"availableNow": True}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def stream_facts(records, inp):
    classified = facts.classify_records(records, inp.dim, inp.topic)
    return facts.fact_details(classified, dedupe=False).select(*facts.FACT_COLUMNS)


def test_daily_totals_survive_a_restart(spark, small, scratch_dir):
    inp = RechargeInputs(spark, small)
    split = inp.log.agg(F.percentile_approx(F.unix_millis("timestamp"), 0.5)).first()[0]
    early = inp.log.where(F.unix_millis("timestamp") <= split)
    late = inp.log.where(F.unix_millis("timestamp") > split)
    topic = os.path.join(scratch_dir, "topic")
    sink, ckpt = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "ckpt")

    stage_topic_files(early, os.path.join(topic, "part-a"), max_records_per_file=400)
    q = totals.start_running_totals(
        stream_facts(file_log_stream(spark, topic + "/*"), inp), "daily", sink, ckpt, RUN_TO_END
    )
    q.awaitTermination()
    first = totals.latest_totals(spark, sink, "daily").count()

    stage_topic_files(late, os.path.join(topic, "part-b"), max_records_per_file=400)
    q = totals.start_running_totals(
        stream_facts(file_log_stream(spark, topic + "/*"), inp), "daily", sink, ckpt, RUN_TO_END
    )
    q.awaitTermination()
    got = rows(totals.latest_totals(spark, sink, "daily"), "day_key", "orders", "amount", "successes")
    expect = rows(reports.daily_overview(inp.facts), "day_key", "orders", "amount", "successes")
    assert first > 0 and got == expect


def test_hourly_ranking_folds_its_batches_and_survives_a_restart(spark, small, scratch_dir, monkeypatch):
    monkeypatch.setattr(batch_table, "FOLD_EVERY", 2)
    inp = RechargeInputs(spark, small)
    split = inp.log.agg(F.percentile_approx(F.unix_millis("timestamp"), 0.5)).first()[0]
    topic = os.path.join(scratch_dir, "topic")
    sink, ckpt = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "ckpt")
    cols = ("hour_key", "rank", "province", "orders", "success_rate")
    for part, records in (("part-a", F.unix_millis("timestamp") <= split), ("part-b", F.unix_millis("timestamp") > split)):
        stage_topic_files(inp.log.where(records), os.path.join(topic, part), max_records_per_file=400)
        stream = stream_facts(file_log_stream(spark, topic + "/*"), inp)
        totals.start_running_totals(stream, "hour_province", sink, ckpt, RUN_TO_END).awaitTermination()
    assert totals.read_batches(spark, sink, totals.report_schema("hour_province")).where("batch_id = -1").count() > 0
    assert rows(totals.read_hourly_ranking(spark, sink), *cols) == rows(jobs.top_provinces_per_hour(spark, small), *cols)


@pytest.mark.parametrize(
    "job,batch,cols",
    [
        ("stream_minute_totals", "minute_orders", ("minute_key", "orders")),
        ("stream_hour_province_failure_totals", "hour_province_failures", ("hour_key", "province", "failures")),
        ("stream_hourly_revenue_totals", "hourly_revenue", ("hour_key", "successes", "amount")),
        ("stream_hourly_ranking_totals", "top_provinces_per_hour", ("hour_key", "rank", "province", "orders", "success_rate")),
    ],
)
def test_stream_totals_equal_batch_reports(spark, small, job, batch, cols):
    got = rows(getattr(io_jobs, job)(spark, small), *cols)
    assert got == rows(getattr(jobs, batch)(spark, small), *cols)


def test_named_stream_goes_on_in_its_work_folder(spark, small, scratch_dir):
    first = rows(io_jobs.recharge_report_stream(spark, small, scratch_dir), "hash_key", "field", "value")
    again = rows(io_jobs.recharge_report_stream(spark, small, scratch_dir), "hash_key", "field", "value")
    assert first == again == rows(jobs.counter_layout(spark, small), "hash_key", "field", "value")


def test_batch_ranking_has_one_ranking_per_hour_and_batch(spark, small):
    got = io_jobs.stream_batch_ranking(spark, small)
    per = got.groupBy("batch_id", "hourtime").count()
    assert per.where("count > 1").count() == 0
    hours = jobs.ranking_wide_rows(spark, small).select("hourtime").distinct().count()
    assert got.select("hourtime").distinct().count() == hours


def test_rate_limited_batches_lose_nothing(spark, small):
    sizes = io_jobs.stream_rate_limited_ingest(spark, small, cap=100, every="1 second")
    got = sizes.collect()
    total = RechargeInputs(spark, small).log.where("topic = 'topup-events'").select("partition", "offset").distinct().count()
    assert len(got) >= total // 100 and all(r.records <= 100 for r in got)
    assert sum(r.records for r in got) == total


def test_custom_handlers_job_equals_batch_report(spark, small):
    got = rows(io_jobs.custom_batch_handlers(spark, small), "hour_key", "successes", "amount")
    assert got == rows(jobs.hourly_revenue(spark, small), "hour_key", "successes", "amount")


def test_offset_ledger_update_merges(spark, small):
    got = {(r.topic, r.partition): r.until_offset for r in io_jobs.offset_ledger_update(spark, small).collect()}
    inp = RechargeInputs(spark, small)
    ends = {(r.topic, r.partition): r.until_offset for r in offsets.end_offsets(inp.log).collect()}
    stored = {(r.topic, r.partition): r.next_offset
              for r in inp.parsed_ledger.where("group_id = 'topup-report'").collect()}
    assert set(got) == set(ends) | set(stored)
    for key, value in got.items():
        assert value == max(v for v in (ends.get(key), stored.get(key)) if v is not None)


def test_counter_store_merge_job(spark, small):
    merged = {(r.hash_key, r.field): r.value for r in io_jobs.counter_store_merge(spark, small).collect()}
    expect = {(r.hash_key, r.field): r.value or 0.0
              for r in stored_counters(RechargeInputs(spark, small).counter_store).collect()}
    for r in jobs.counter_layout(spark, small).collect():
        expect[(r.hash_key, r.field)] = expect.get((r.hash_key, r.field), 0.0) + r.value
    assert merged.keys() == expect.keys()
    assert all(merged[k] == pytest.approx(v) for k, v in expect.items())


@pytest.mark.parametrize("database", [False, True])
def test_ranking_table_jobs(spark, small, scratch_dir, database):
    urls = [(f"jdbc:derby:{scratch_dir}/{name};create=true", DERBY) if database else () for name in ("append", "upsert")]
    inp = RechargeInputs(spark, small)
    stored = inp.hour_ranking.count()
    new = jobs.ranking_wide_rows(spark, small)
    assert io_jobs.ranking_table_append(spark, small, *urls[0]).count() == stored + new.count()
    upserted = io_jobs.ranking_table_upsert(spark, small, *urls[1])
    new_hours = {r.hourtime for r in new.select("hourtime").collect()}
    kept = inp.hour_ranking.where(~F.col("hourtime").isin(list(new_hours))).count()
    assert upserted.count() == kept + len(new_hours)


BACKLOG_JOBS = [
    "custom_batch_handlers",
    "stream_daily_totals",
    "stream_final_hourly_revenue",
    "recharge_report_resume",
    "recharge_report_stream",
    "stream_hour_province_failure_totals",
    "stream_hourly_ranking_totals",
    "stream_hourly_revenue_totals",
    "stream_offset_ledger",
    "stream_minute_totals",
    "stream_quarantine",
    "stream_redelivery_filter",
]


@pytest.mark.parametrize("job", BACKLOG_JOBS)
def test_a_backlog_is_read_by_all_task_slots(spark, small, scratch_dir, monkeypatch, job):
    monkeypatch.setattr(io_jobs, "BATCH_RECORDS", 60)
    monkeypatch.setattr(io_jobs, "new_work_dir", lambda *_: scratch_dir)
    getattr(io_jobs, job)(spark, small).collect()
    files = [f for _, _, names in os.walk(os.path.join(scratch_dir, "topic")) for f in names if f.endswith(".parquet")]
    batches = [f for f in os.listdir(os.path.join(scratch_dir, "checkpoint", "commits")) if f.isdigit()]
    assert len(files) > 4 and len(batches) == -(-len(files) // (io_jobs.FILES_PER_SLOT * spark.sparkContext.defaultParallelism))


SHUFFLING_JOBS = [
    "stream_hour_province_failure_totals",
    "stream_redelivery_filter",
    "stream_hourly_ranking_totals",
    "stream_hourly_revenue_totals",
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_a_stream_has_no_more_partitions_than_its_task_slots_need(spark, small, scratch_dir, monkeypatch, job):
    monkeypatch.setattr(io_jobs, "new_work_dir", lambda *_: scratch_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        getattr(io_jobs, job)(spark, small)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    with open(os.path.join(scratch_dir, "checkpoint", "offsets", "0")) as log:
        settings = json.loads(log.read().splitlines()[1])["conf"]
    assert int(settings["spark.sql.shuffle.partitions"]) == 2 * spark.sparkContext.defaultParallelism


def test_files_written_side_by_side_are_read_in_the_order_of_send_times(spark, data_root, scratch_dir):
    inp, folder, spans = RechargeInputs(spark, os.path.join(data_root, "sf0.01")), os.path.join(scratch_dir, "topic"), []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # one task for each range
    try:
        stage_topic_files(inp.log, folder, inp.topic, 1000)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

    def note(batch, batch_id):
        spans.append(batch.agg(F.min("timestamp"), F.max("timestamp")).first())

    file_log_stream(spark, folder).writeStream.option("checkpointLocation", os.path.join(scratch_dir, "checkpoint")).foreachBatch(note).trigger(**RUN_TO_END).start().awaitTermination()
    assert len(spans) > 8 and all(before[1] <= after[0] for before, after in zip(spans, spans[1:]))
