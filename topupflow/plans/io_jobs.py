"""Named jobs that write: sinks, the report application and streaming totals.

Each takes ``(spark, data_dir)``, runs against the stored tables in
``data_dir``, writes into a fresh folder under the session's checkpoint root
and returns what it reads back. Streams consume the topic staged as record
files (the broker stand-in), with ``availableNow`` so a run ends when the topic is
drained. A micro-batch reads several files for each task slot, so that all slots have
work; where a batch's size shows in the result, it reads one file.
Given the ``work_dir`` of an earlier run, a streaming job goes on from its
checkpoint and reads only records that are new in the log.

Rankings go to the database at ``jdbc_url`` if a job is given one, and otherwise to a
table in the work folder. So every job runs on a cluster without a database too.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.operators import counters, facts, offsets, ranking, renames, reports
from topupflow.operators.lookup import broadcast_if_small
from topupflow.plans.backfill import run_backfill
from topupflow.plans.inputs import RechargeInputs
from topupflow.plans.jobs import REPORT_GROUP, ranking_wide_rows
from topupflow.schemas import LOG_SCHEMA, RANKING_COLUMNS, RANKING_TABLE_SCHEMA
from topupflow.session import new_work_dir
from topupflow.sinks.batch_table import read_batches, read_if_present, write_batch
from topupflow.sinks.counter_store import CounterStore
from topupflow.sinks.log_archive import archive_contents, archive_log, read_log_archive
from topupflow.sinks.publish import publish_lines, read_published
from topupflow.sinks.ranking_table import (
    append_ranking_rows,
    create_ranking_table,
    read_ranking_table,
    upsert_ranking_rows,
)
from topupflow.sources.counters import stored_counters
from topupflow.streaming import totals
from topupflow.streaming.app import LEDGER_SCHEMA, RechargeReportApp, ReportOutputs
from topupflow.streaming.books import RevenueBooks
from topupflow.streaming.handlers import batch_handlers
from topupflow.streaming.redelivery import offset_runs, read_deliveries, start_redelivery_filter
from topupflow.streaming.source import file_log_stream, stage_topic_files

# Most records of a staged file, and of a micro-batch that reads one file.
BATCH_RECORDS = 50_000
# Files that a micro-batch reads for each task slot if its size is left open. A batch has
# fixed costs of some seconds, about what it takes to read so many files.
FILES_PER_SLOT = 4
RUN_TO_END = {"availableNow": True}


def _files_per_batch(spark: SparkSession, batch_records: int | None) -> int:
    return 1 if batch_records else FILES_PER_SLOT * spark.sparkContext.defaultParallelism


def _staged_stream(spark: SparkSession, inp: RechargeInputs, work: str, batch_records: int | None = None, starts: DataFrame | None = None) -> DataFrame:
    """The topic as a stream of files; those of an earlier run stay, and records after their last offsets join them.

    No micro-batch has more than ``batch_records``; without it, batches grow with the task slots.
    ``starts`` (``topic, partition, until_offset``) holds positions that were consumed elsewhere.
    """
    folder = os.path.join(work, "topic")
    staged, log = read_if_present(spark, f"{folder}/*", LOG_SCHEMA), inp.log
    ends = [d for d in (starts, staged and offsets.end_offsets(staged, inp.topic)) if d is not None]
    if ends:
        read = reduce(DataFrame.unionByName, ends).groupBy("topic", "partition").agg(F.max("until_offset").alias("until"))
        log = log.join(broadcast_if_small(read), ["topic", "partition"], "left").where("until IS NULL OR offset >= until").select(*LOG_SCHEMA.fieldNames())
    stage_topic_files(log, os.path.join(folder, uuid.uuid4().hex), inp.topic, batch_records or BATCH_RECORDS)
    return file_log_stream(spark, f"{folder}/*", _files_per_batch(spark, batch_records))


def _stream_facts(records: DataFrame, inp: RechargeInputs) -> DataFrame:
    """Facts of a stream; the staged topic holds each position once, so no stateful dedupe."""
    classified = facts.classify_records(records, inp.dim, inp.topic, inp.zone, inp.dim_rows)
    return facts.fact_details(classified, dedupe=False).select(*facts.FACT_COLUMNS)


# --- sinks -----------------------------------------------------------------


def publish_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every distinct position's non-null line as a keyless message; read them back."""
    inp = RechargeInputs(spark, data_dir)
    work = new_work_dir(spark, "publish")
    lines = (
        inp.log.where(F.col("topic") == inp.topic)
        .select("partition", "offset", "value")
        .distinct()
        .where(F.col("value").isNotNull())
    )
    folder = os.path.join(work, "messages")
    publish_lines(lines, folder=folder)
    return read_published(spark, folder).select("value")


def offset_ledger_update(spark: SparkSession, data_dir: str, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """The report group's positions after a run over the whole log, merged with its stored ledger.

    The run writes every report first (quarantine, counters, rankings) and the
    run's end offsets last; the merged ledger is then written and read back.
    """
    inp = RechargeInputs(spark, data_dir)
    work = new_work_dir(spark, "ledger")
    outputs = ReportOutputs(os.path.join(work, "out"), jdbc_url, jdbc_properties=jdbc_properties or {})
    run_backfill(inp.log, inp.dim, outputs, 0, inp.topic)
    run_ends = (
        read_batches(spark, outputs.ledger, LEDGER_SCHEMA)
        .groupBy("topic", "partition")
        .agg(F.max("until_offset").alias("until_offset"))
    )
    merged = offsets.merge_ledger(run_ends, inp.parsed_ledger, REPORT_GROUP)
    path = os.path.join(work, "offset_ledger")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def counter_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counters plus the whole log's deltas, written back to the store."""
    inp = RechargeInputs(spark, data_dir)
    store = CounterStore(spark, new_work_dir(spark, "counters"))
    store.initialize(stored_counters(inp.counter_store))
    store.add_batch(counters.counter_layout(inp.facts), 0)
    return store.read()


def ranking_table_append(spark: SparkSession, data_dir: str, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """The stored ranking table after appending the whole log's hourly rows."""
    inp, rows = RechargeInputs(spark, data_dir), ranking_wide_rows(spark, data_dir)
    if jdbc_url:
        create_ranking_table(inp.hour_ranking, jdbc_url, "HOUR_RANKING", jdbc_properties)
        append_ranking_rows(rows, jdbc_url, "HOUR_RANKING", 0, jdbc_properties)
        return read_ranking_table(spark, jdbc_url, "HOUR_RANKING", jdbc_properties)
    table = new_work_dir(spark, "ranking-append")
    write_batch(inp.hour_ranking, table, 0, run="stored")
    write_batch(rows, table, 0)
    return read_batches(spark, table, RANKING_TABLE_SCHEMA).select(*RANKING_COLUMNS)


def ranking_table_upsert(spark: SparkSession, data_dir: str, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """The stored ranking table with each computed hour's rows replaced."""
    inp, rows = RechargeInputs(spark, data_dir), ranking_wide_rows(spark, data_dir)
    if jdbc_url:
        create_ranking_table(inp.hour_ranking, jdbc_url, "HOUR_RANKING", jdbc_properties)
        upsert_ranking_rows(rows, jdbc_url, "HOUR_RANKING", jdbc_properties)
        return read_ranking_table(spark, jdbc_url, "HOUR_RANKING", jdbc_properties)
    work = new_work_dir(spark, "ranking-upsert")
    rows.write.parquet(os.path.join(work, "new"))
    new = spark.read.parquet(os.path.join(work, "new"))
    ranking.replace_hours(inp.hour_ranking, new).write.parquet(os.path.join(work, "table"))
    return spark.read.parquet(os.path.join(work, "table"))


def log_archive(spark: SparkSession, data_dir: str, archive_dir: str | None = None) -> DataFrame:
    """File every record of every topic by arrival day, and list what the archive then holds.

    Given the ``archive_dir`` of earlier runs, the job adds only records that are new.
    """
    archive_dir = archive_dir or os.path.join(new_work_dir(spark, "archive"), "records")
    archive_log(RechargeInputs(spark, data_dir).log, archive_dir)
    return archive_contents(read_log_archive(spark, archive_dir))


def province_rename(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Move stored counters and rankings of renamed provinces to their new names; returns the counter store.

    Writes the store to ``counters`` and the ranking table to ``hour_ranking`` in the work folder.
    """
    inp = RechargeInputs(spark, data_dir)
    work = work_dir or new_work_dir(spark, "province-rename")
    names = renames.renamed_provinces(inp.province_lines)
    write_batch(renames.rename_rankings(inp.hour_ranking, names), os.path.join(work, "hour_ranking"), 0)
    store = CounterStore(spark, os.path.join(work, "counters"))
    store.initialize(renames.rename_counters(stored_counters(inp.counter_store), names))
    return store.read()


def recharge_report_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
) -> DataFrame:
    """All reports as one batch; returns the counter store. Another run in the same ``work_dir`` replaces this one."""
    inp = RechargeInputs(spark, data_dir)
    outputs = ReportOutputs(work_dir or new_work_dir(spark, "backfill"), jdbc_url, jdbc_properties=jdbc_properties or {})
    return run_backfill(inp.log, inp.dim, outputs, 0, inp.topic).read()


# --- the streaming application ----------------------------------------------


def _run_app(
    spark: SparkSession,
    data_dir: str,
    purpose: str,
    work_dir: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    direction: str = "top",
    stored: bool = False,
    **batches: int,
) -> RechargeReportApp:
    """Run the application until it has read the topic; with ``stored``, from the stored offsets and counters on.

    ``batches`` may set the ``batch_records``.
    """
    inp = RechargeInputs(spark, data_dir)
    work = work_dir or new_work_dir(spark, purpose)
    outputs = ReportOutputs(os.path.join(work, "out"), jdbc_url, jdbc_properties=jdbc_properties or {})
    app = RechargeReportApp(inp.dim, outputs, REPORT_GROUP, inp.topic, direction=direction, dim_rows=inp.dim_rows)
    try:
        if stored:
            app.take_over(stored_counters(inp.counter_store), inp.parsed_ledger)
        stream = _staged_stream(spark, inp, work, starts=app.ledger().drop("group_id") if stored else None, **batches)
        app.start(stream, os.path.join(work, "checkpoint"), RUN_TO_END).awaitTermination()
    finally:
        app.close()
    return app


def recharge_report_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """The whole application over the streamed topic; returns the counter store."""
    return _run_app(spark, data_dir, "report-stream", work_dir, jdbc_url, jdbc_properties).counters()


def recharge_report_resume(spark: SparkSession, data_dir: str, work_dir: str | None = None, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Take over from an earlier system: go on at its stored offsets and add to its stored counters.

    Returns the counter store. Records before a stored offset were counted by the earlier
    system and are not read. Run again in the same ``work_dir``, after a stop or when the
    log has grown, the job goes on where it was, and without new records changes nothing.
    """
    return _run_app(spark, data_dir, "report-resume", work_dir, jdbc_url, jdbc_properties, stored=True).counters()


def stream_batch_ranking(spark: SparkSession, data_dir: str, work_dir: str | None = None, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Per-batch rankings: within each micro-batch, per hour, the ten provinces with the
    fewest orders (rate unrounded), appended once per batch and hour with the batch id."""
    return _run_app(spark, data_dir, "batch-ranking", work_dir, jdbc_url, jdbc_properties, "bottom", batch_records=BATCH_RECORDS).rankings()


def stream_offset_ledger(spark: SparkSession, data_dir: str, work_dir: str | None = None, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """The ledger after every batch's reports succeeded: end offset per partition."""
    return _run_app(spark, data_dir, "offset-ledger", work_dir, jdbc_url, jdbc_properties).ledger()


def stream_quarantine(spark: SparkSession, data_dir: str, work_dir: str | None = None, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """The quarantine table after the whole topic streamed through."""
    return _run_app(spark, data_dir, "quarantine", work_dir, jdbc_url, jdbc_properties).quarantine()


# --- running totals ----------------------------------------------------------


def _run_totals(spark: SparkSession, data_dir: str, report: str, work_dir: str | None) -> DataFrame:
    inp = RechargeInputs(spark, data_dir)
    work = work_dir or new_work_dir(spark, f"totals-{report}")
    stream_facts = _stream_facts(_staged_stream(spark, inp, work), inp)
    sink = os.path.join(work, "totals")
    query = totals.start_running_totals(
        stream_facts, report, sink, os.path.join(work, "checkpoint"), RUN_TO_END
    )
    query.awaitTermination()
    return totals.latest_totals(spark, sink, report)


def stream_daily_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running per-day orders, amount and successes over the topic stream."""
    return _run_totals(spark, data_dir, "daily", work_dir)


def stream_minute_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running per-minute orders over the topic stream."""
    return _run_totals(spark, data_dir, "minute", work_dir)


def stream_hour_province_failure_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running failures per hour and province over the topic stream."""
    return _run_totals(spark, data_dir, "hour_province_failures", work_dir)


def stream_hourly_revenue_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running successes and amount per hour over the topic stream."""
    return _run_totals(spark, data_dir, "hourly_revenue", work_dir)


def stream_hourly_ranking_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each whole hour's top-ten ranking, from running totals per hour and province."""
    work = work_dir or new_work_dir(spark, "hourly-ranking")
    _run_totals(spark, data_dir, "hour_province", work)
    return totals.read_hourly_ranking(spark, os.path.join(work, "totals"))


def stream_final_hourly_revenue(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each hour's revenue as posted once, an hour after it ended, and later arrivals as corrections."""
    inp = RechargeInputs(spark, data_dir)
    work = work_dir or new_work_dir(spark, "final-revenue")
    classified = facts.classify_records(_staged_stream(spark, inp, work), inp.dim, inp.topic, inp.zone, inp.dim_rows)
    books = RevenueBooks(spark, os.path.join(work, "books"))
    books.start(facts.fact_details(classified, dedupe=False), os.path.join(work, "checkpoint"), RUN_TO_END).awaitTermination()
    return books.posted().unionByName(books.open())


def stream_redelivery_filter(spark: SparkSession, data_dir: str, work_dir: str | None = None, batch_records: int | None = None) -> DataFrame:
    """Pass each record on once, and list the unbroken runs of offsets that were read, with the rows held back."""
    inp = RechargeInputs(spark, data_dir)
    work = work_dir or new_work_dir(spark, "redeliveries")
    topic, passed = os.path.join(work, "topic"), os.path.join(work, "passed")
    if read_if_present(spark, topic, LOG_SCHEMA) is None:
        stage_topic_files(inp.log, topic, inp.topic, batch_records or BATCH_RECORDS, redeliveries=True)
    start_redelivery_filter(file_log_stream(spark, topic, _files_per_batch(spark, batch_records)), passed, os.path.join(work, "checkpoint"), RUN_TO_END).awaitTermination()
    return offset_runs(read_deliveries(spark, passed))


def stream_rate_limited_ingest(spark: SparkSession, data_dir: str, cap: int = BATCH_RECORDS, every: str = "10 seconds") -> DataFrame:
    """Records per micro-batch when a batch starts ``every`` so often and takes ``cap`` records at most.

    Their sum is the whole topic; the job ends once it has read it. The cap does not depend
    on the topic's size.
    """
    inp = RechargeInputs(spark, data_dir)
    work = new_work_dir(spark, "rate-limited")
    stream = _staged_stream(spark, inp, work, cap)
    sink = os.path.join(work, "batch_sizes")

    def record_size(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count(F.lit(1)).alias("records")), sink, batch_id)

    query = (
        stream.writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
        .foreachBatch(record_size)
        .trigger(processingTime=every)
        .start()
    )
    query.processAllAvailable()
    query.stop()
    from pyspark.sql import types as T

    sizes = read_batches(spark, sink, T.StructType([T.StructField("records", T.LongType())]))
    return sizes.select("batch_id", "records", F.lit(cap).cast("bigint").alias("cap"))


def custom_batch_handlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's transform (facts) and handler (hourly revenue per batch) run on each micro-batch."""
    inp = RechargeInputs(spark, data_dir)
    work = new_work_dir(spark, "handlers")
    stream = _staged_stream(spark, inp, work)
    revenue_dir = os.path.join(work, "hourly_revenue")
    commits_dir = os.path.join(work, "commits")

    def to_facts(batch: DataFrame) -> DataFrame:
        return facts.fact_details(facts.classify_records(batch, inp.dim, inp.topic, inp.zone, inp.dim_rows)).select(*facts.FACT_COLUMNS)

    def revenue(batch_facts: DataFrame, batch_id: int) -> None:
        write_batch(reports.hourly_revenue(batch_facts), revenue_dir, batch_id)

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_batch(offsets.end_offsets(batch, inp.topic), commits_dir, batch_id)

    query = (
        stream.writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
        .foreachBatch(batch_handlers(to_facts, revenue, commit=commit))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("hour_key", T.StringType()),
            T.StructField("successes", T.LongType()),
            T.StructField("amount", T.DoubleType()),
        ]
    )
    per_batch = read_batches(spark, revenue_dir, schema)
    return per_batch.groupBy("hour_key").agg(
        F.sum("successes").cast("bigint").alias("successes"), F.sum("amount").alias("amount")
    )
