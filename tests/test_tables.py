"""Jobs over the stored test tables, checked against independent restatements.

* facts and rejects against the plain-Python rules of ``brute_force``;
* every query with reference SQL against DuckDB running that SQL;
* approximate queries against their error bounds;
* laws that tie reports together.
"""

from __future__ import annotations

import collections
import os

import duckdb
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from topupflow.plans import io_jobs, jobs
from topupflow.plans.sql import oracle_queries

TABLES = ("recharge_log", "province_lines", "offset_ledger", "counter_store", "hour_ranking")
FOLDERS = ("sf0.01", "odd")


def folder(data_root, name):
    return os.path.join(data_root, name)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "timestamp"):
        return value.timestamp()
    return value


def bag(rows):
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("name", FOLDERS)
def test_facts_match_brute_force(spark, data_root, name):
    d = folder(data_root, name)
    con = duck(d)
    dim = bf.province_dim(con.sql("SELECT line_no, line FROM province_lines").fetchall())
    cols = ["topic", "partition", "offset", "timestamp", "value"]
    rows = [dict(zip(cols, r)) for r in con.sql(
        'SELECT topic, "partition", "offset", "timestamp", value FROM recharge_log').fetchall()]
    expect_facts, expect_rejects = bf.facts_and_rejects(rows, dim)

    got = {(r.partition, r.offset): r.asDict() for r in jobs.recharge_facts(spark, d).collect()}
    assert set(got) == set(expect_facts)
    for key, fact in got.items():
        want = expect_facts[key]
        assert {c: fact[c] for c in fact if c not in ("partition", "offset")} == {
            c: want[c] for c in fact if c not in ("partition", "offset")
        }
    rejects = {(r.partition, r.offset): (r.value, r.reject_reason)
               for r in jobs.validate_recharge_records(spark, d).collect()}
    assert rejects == expect_rejects
    spark_dim = {r.province_code: r.province for r in jobs.load_province_dim(spark, d).collect()}
    assert spark_dim == dim


def job(query):
    """The batch job of that name, else the job that writes (sinks and streams)."""
    return getattr(jobs, query, None) or getattr(io_jobs, query)


CASES = [(q, f) for q in sorted(oracle_queries()) for f in FOLDERS if hasattr(jobs, q) or f == "sf0.01"]


@pytest.mark.parametrize("query,name", CASES)
def test_query_matches_reference_sql(spark, data_root, name, query):
    d = folder(data_root, name)
    rel = duck(d).sql(oracle_queries()[query])
    df = job(query)(spark, d)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert bag(df.collect()) == bag(rel.fetchall())


@pytest.fixture(scope="module")
def sf01(data_root):
    return folder(data_root, "sf0.01")


def test_percentiles_within_rank_error(spark, sf01):
    durations = collections.defaultdict(list)
    for r in jobs.recharge_facts(spark, sf01).select("hour_key", "duration_ms").collect():
        durations[r.hour_key].append(r.duration_ms)
    for r in jobs.processing_time_percentiles(spark, sf01).collect():
        values = sorted(durations[r.hour_key])
        n = len(values)
        assert r.orders == n and r.p50_ms <= r.p95_ms <= r.p99_ms
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_requests_within_five_percent(spark, sf01):
    exact = collections.defaultdict(set)
    orders = collections.Counter()
    details = jobs.RechargeInputs(spark, sf01).details
    for r in details.select("day_key", "request_id").collect():
        exact[r.day_key].add(r.request_id)
        orders[r.day_key] += 1
    for r in jobs.distinct_requests_per_day(spark, sf01).collect():
        n = len(exact[r.day_key])
        assert r.orders == orders[r.day_key]
        assert abs(r.distinct_requests - n) <= 0.05 * n and r.distinct_requests <= r.orders


def test_report_laws(spark, sf01):
    daily = {r.day_key: r for r in jobs.daily_overview(spark, sf01).collect()}
    minute_sum = collections.Counter()
    for r in jobs.minute_orders(spark, sf01).collect():
        minute_sum[r.minute_key[:8]] += r.orders
    for day, r in daily.items():
        assert r.successes <= r.orders and minute_sum[day] == r.orders
    prov = collections.Counter()
    for r in jobs.province_daily_revenue(spark, sf01).collect():
        prov[r.day_key] += r.orders
    assert prov == collections.Counter({d: r.orders for d, r in daily.items()})
    fails = collections.Counter()
    for r in jobs.failure_code_counts(spark, sf01).collect():
        fails[r.day_key] += r.failures
    assert all(fails[d] == r.orders - r.successes for d, r in daily.items())
    rollup = jobs.hour_province_rollup(spark, sf01)
    totals = rollup.groupBy("level").agg(F.sum("orders").alias("o")).collect()
    assert len({r.o for r in totals}) == 1


def test_source_jobs(spark, data_root, sf01):
    ledger = {(r.group_id, r.topic, r.partition): r.next_offset for r in jobs.ledger_parse(spark, sf01).collect()}
    assert ("topup-report", "topup-events-audit", 0) in ledger
    con = duck(sf01)
    stored = dict(((g, f), v) for g, f, v in con.sql("SELECT group_id, field, value FROM offset_ledger").fetchall())
    starts = {p: o for (g, t, p), o in ledger.items() if g == "topup-report" and t == "topup-events"}
    expect = con.sql(
        "SELECT DISTINCT \"partition\", \"offset\" FROM recharge_log WHERE topic = 'topup-events'"
    ).fetchall()
    expect = {(p, o) for p, o in expect if p not in starts or o >= starts[p]}
    got = {(r.partition, r.offset) for r in jobs.resume_from_ledger(spark, sf01).collect()}
    assert got == expect and stored
    lag = {(r.topic, r.partition): r for r in jobs.partition_lag(spark, sf01).collect()}
    assert lag[("topup-events", 12)].end_offset is None and lag[("topup-events", 12)].pending == 0
    conflicts = {r.province_code: r for r in jobs.province_code_conflicts(spark, sf01).collect()}
    assert all(r.lines == len(r.stale_names) + 1 for r in conflicts.values())


def test_counter_store_views(spark, sf01):
    view = {r.day_key: r for r in jobs.counter_store_daily_view(spark, sf01).collect()}
    assert view and all(len(d) == 8 and d.isdigit() for d in view)
    recon = jobs.counter_reconciliation(spark, sf01).collect()
    days = {r.hash_key[:8] for r in recon}
    assert days and days <= set(view)
    for r in recon:
        assert r.diff == pytest.approx((r.computed or 0.0) - (r.stored or 0.0))
