"""Reports, rankings and counter layout on hand-built facts."""

from __future__ import annotations

import pytest

from test_records import GOLDEN, make_log
from topupflow.operators import facts, ranking, reports, toplists
from topupflow.sources.province import load_province_dim

FACT_SCHEMA = (
    "partition int, offset bigint, day_key string, hour_key string, minute_key string, "
    "province string, amount double, success bigint, duration_ms bigint"
)


@pytest.fixture(scope="module")
def golden_facts(spark):
    from test_records import PROVINCE_LINES

    dim = load_province_dim(spark.createDataFrame(PROVINCE_LINES, "line_no bigint, line string"))
    return facts.recharge_facts(make_log(spark, GOLDEN), dim).cache()


def hour_facts(spark, counts, successes=None, hour="2026030112"):
    """Facts for one hour: province name -> number of orders (first ``successes`` succeed)."""
    rows, offset = [], 0
    for name, n in counts.items():
        ok = (successes or {}).get(name, n)
        for i in range(n):
            rows.append((0, offset, hour[:8], hour, hour + "00", name, 1.0 if i < ok else 0.0, 1 if i < ok else 0, 5))
            offset += 1
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_daily_overview(golden_facts):
    got = [tuple(r) for r in reports.daily_overview(golden_facts).orderBy("day_key").collect()]
    assert got == [("20170412", 6, 9100.5, 4, 2559), ("20170413", 1, 700.0, 1, 0)]


def test_minute_orders_sum_to_daily(golden_facts):
    got = {r.minute_key: r.orders for r in reports.minute_orders(golden_facts).collect()}
    assert got["201704120300"] == 2 and len(got) == 6 and sum(got.values()) == 7


def test_hour_province_reports(golden_facts):
    rates = {(r.hour_key, r.province): (r.orders, r.successes, r.success_rate)
             for r in reports.hour_province_success_rate(golden_facts).collect()}
    assert rates[("2017041203", "北京")] == (3, 2, 2 / 3)
    fails = {(r.hour_key, r.province): r.failures for r in reports.hour_province_failures(golden_facts).collect()}
    assert fails == {
        ("2017041203", "北京"): 1,
        ("2017041203", "广东"): 1,
        ("2017041204", "广东"): 0,
        ("2017041223", "上海"): 0,
        ("2017041300", "上海"): 0,
    }


def test_hourly_revenue(golden_facts):
    got = [tuple(r) for r in reports.hourly_revenue(golden_facts).orderBy("hour_key").collect()]
    assert got == [("2017041203", 2, 8000.0), ("2017041204", 1, 1000.5),
                   ("2017041223", 1, 100.0), ("2017041300", 1, 700.0)]


def test_golden_rankings(golden_facts):
    rates = reports.hour_province_success_rate(golden_facts)
    top = [tuple(r) for r in ranking.top_provinces_per_hour(rates).where("hour_key = '2017041203'").orderBy("rank").collect()]
    assert top == [("2017041203", 1, "北京", 3, 0.7), ("2017041203", 2, "广东", 1, 0.0)]
    bottom = [tuple(r) for r in ranking.bottom_provinces_per_hour(rates).where("hour_key = '2017041203'").orderBy("rank").collect()]
    assert bottom == [("2017041203", 1, "广东", 1, 0.0), ("2017041203", 2, "北京", 3, 2 / 3)]


def test_ranking_cut_and_direction(spark):
    names = {f"P{n:02d}": n for n in range(1, 13)}
    rates = reports.hour_province_success_rate(hour_facts(spark, names))
    top = [r.province for r in ranking.top_provinces_per_hour(rates).orderBy("rank").collect()]
    assert top == [f"P{n:02d}" for n in range(12, 2, -1)]
    bottom = [r.province for r in ranking.bottom_provinces_per_hour(rates).orderBy("rank").collect()]
    assert bottom == [f"P{n:02d}" for n in range(1, 11)]


def test_ranking_ties_break_by_name(spark):
    rates = reports.hour_province_success_rate(hour_facts(spark, {f"P{n:02d}": 2 for n in range(12, 0, -1)}))
    for fn in (ranking.top_provinces_per_hour, ranking.bottom_provinces_per_hour):
        assert [r.province for r in fn(rates).orderBy("rank").collect()] == [f"P{n:02d}" for n in range(1, 11)]


def test_rate_rounds_half_up(spark):
    rates = reports.hour_province_success_rate(
        hour_facts(spark, {"A": 4, "B": 20, "C": 3}, successes={"A": 1, "B": 7, "C": 2})
    )
    top = {r.province: r.success_rate for r in ranking.top_provinces_per_hour(rates).collect()}
    assert top == {"A": 0.3, "B": 0.4, "C": 0.7}
    bottom = {r.province: r.success_rate for r in ranking.bottom_provinces_per_hour(rates).collect()}
    assert bottom["A"] == 0.25 and bottom["B"] == 0.35


def test_ranking_list_and_wide_rows(spark):
    # A name with a quote must be stored exactly.
    facts_df = hour_facts(spark, {"O'Brannock": 3, "Saint-Orlo": 1})
    ranked = ranking.top_provinces_per_hour(reports.hour_province_success_rate(facts_df))
    lst = ranking.ranking_list(ranked).first()
    assert [(x.province, x.success_rate) for x in lst.ranking] == [("O'Brannock", 1.0), ("Saint-Orlo", 1.0)]
    wide = ranking.ranking_wide_rows(ranking.ranking_list(ranked)).first()
    assert wide.hourtime == 2026030112 and wide.pro_one == "O'Brannock" and wide.pro_two == "Saint-Orlo"
    assert wide.pro_three is None and wide.succrate_ten is None and len(wide) == 21


def test_ranking_table_exploded_counts_copies(spark):
    from topupflow.schemas import RANKING_TABLE_SCHEMA

    row = [2026030100, "A", 0.5, "B", 1.0] + [None] * 16
    other = [2026030100, "C", 0.1] + [None] * 18
    table = spark.createDataFrame([row, row, other], RANKING_TABLE_SCHEMA)
    got = sorted(tuple(r) for r in ranking.ranking_table_exploded(table).collect())
    assert got == [
        (2026030100, 1, "A", 0.5, 2), (2026030100, 1, "A", 0.5, 2),
        (2026030100, 1, "C", 0.1, 1),
        (2026030100, 2, "B", 1.0, 2), (2026030100, 2, "B", 1.0, 2),
    ]


def test_hour_over_hour_crosses_day_end(spark):
    rows = hour_facts(spark, {"A": 2}, hour="2026022823").unionByName(hour_facts(spark, {"A": 5}, hour="2026030100"))
    got = {r.hour_key: (r.orders, r.prev_orders, r.change) for r in reports.hour_over_hour_orders(rows).collect()}
    assert got == {"2026022823": (2, 0, 2), "2026030100": (5, 2, 3)}


def test_rollup_levels_sum_to_total(golden_facts):
    rolled = reports.hour_province_rollup(golden_facts).collect()
    by_level = {}
    for r in rolled:
        by_level.setdefault(r.level, []).append(r)
    total = by_level["total"][0]
    assert (total.orders, total.successes, total.failures) == (7, 5, 2)
    for level in ("hour_province", "hour", "day"):
        assert sum(r.orders for r in by_level[level]) == total.orders
    assert all(r.day_key == r.hour_key[:8] for r in by_level["hour"])


def test_slowest_and_peak(golden_facts):
    slow = toplists.slowest_recharges_per_day(golden_facts, k=2).where("day_key = '20170412'").orderBy("rank").collect()
    assert [(r.rank, r.duration_ms) for r in slow] == [(1, 1607), (2, 1000)]
    peak = toplists.peak_minute_per_day(reports.minute_orders(golden_facts)).orderBy("day_key").collect()
    assert [(r.day_key, r.minute_key, r.orders) for r in peak] == [
        ("20170412", "201704120300", 2), ("20170413", "201704130000", 1)
    ]


def test_dedup_keeps_first_position(spark):
    rows = [
        (1, 5, "20260301", "2026030101", "202603010101", "A", 10.0, 1, 7),
        (0, 9, "20260301", "2026030101", "202603010101", "A", 20.0, 1, 8),
    ]
    details = spark.createDataFrame(rows, FACT_SCHEMA).selectExpr("*", "'R1' AS request_id")
    dup = reports.duplicate_request_report(details).first()
    assert (dup.copies, dup.first_partition, dup.first_offset) == (2, 0, 9)
    day = reports.daily_overview_dedup(details).first()
    assert (day.orders, day.amount, day.duration_ms) == (1, 20.0, 8)
