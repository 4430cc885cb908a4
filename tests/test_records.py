"""Record parsing, validation and facts on small hand-built logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topupflow.functions import compact_epoch_millis, parse_json_object, whitespace_tokens
from topupflow.operators import facts, records
from topupflow.schemas import LOG_SCHEMA
from topupflow.sources.province import load_province_dim, province_code_conflicts, province_tokens

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Invented province file: code 100 appears twice (the later line wins), odd spacing.
PROVINCE_LINES = [(1, "100 Old"), (2, "200 广东"), (3, "  210\t上海  extra\r"), (4, ""), (5, "100 北京"), (6, "   ")]

# Invented notification log (the same shapes the service sends).
GOLDEN = [
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"3000","requestId":"20170412030013393282687799171031","receiveNotifyTime":"20170412030015000","provinceCode":"100"}',
    '{"serviceName":"RECHARGENOTIFYREQ","bussinessRst":"0000","chargefee":"5000","requestId":"20170412030059900000000000000002","receiveNotifyTime":"20170412030100100","provinceCode":"100","extra":{"a":1}}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","chargefee":"2000","requestId":"20170412030100000000000000000003","receiveNotifyTime":"20170412030101000","provinceCode":"100"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0","requestId":"20170412035959999000000000000004","receiveNotifyTime":"20170412040000001","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1000.5","requestId":"20170412040000000000000000000005","receiveNotifyTime":"20170412035959000","provinceCode":"200"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"100","requestId":"20170412235959500000000000000006","receiveNotifyTime":"20170413000000250","provinceCode":"210"}',
    '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"700","requestId":"20170413000000000000000000000007","receiveNotifyTime":"20170413000000000","provinceCode":"210"}',
    '{"serviceName":"otherReq"}',
]


def make_log(spark, values, topic="topup-events", partition=0):
    rows = [(topic, partition, i, T0, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.fixture(scope="module")
def dim(spark):
    lines = spark.createDataFrame(PROVINCE_LINES, "line_no bigint, line string")
    return load_province_dim(lines)


def test_strict_json_object(spark):
    values = [
        '{"a":"x","b":12}',
        '{"a":"x"} trailing',
        '{"a":"x"}{"a":"y"}',
        "{'a':'x'}",
        '[{"a":"x"}]',
        "",
        None,
        "null",
        "plain text",
        '{"a":NaN}',
        '{"a":"x"',
        ' {"a":"x"} ',
        '{"A":"x"}',
        '{"a":null,"b":{"z":[1]}}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    out = df.select(parse_json_object("value", ("a", "b")).alias("j")).collect()
    got = [(r.j.parsed, r.j.a, r.j.b) for r in out]
    assert got == [
        (True, "x", "12"),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (True, "x", None),
        (True, None, None),
        (True, None, '{"z":[1]}'),
    ]


def test_compact_timestamps(spark):
    values = ["20170412030013393", "20171312030013393", "20170230000000000", "20170412240000000",
              "201704120300133930", "2017-04-12030013", "20240229235959999"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.ms for r in df.select(compact_epoch_millis(F.col("s")).alias("ms")).collect()]
    expect0 = int(dt.datetime(2017, 4, 12, 3, 0, 13, 393000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    leap = int(dt.datetime(2024, 2, 29, 23, 59, 59, 999000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert got == [expect0, None, None, None, None, None, leap]


def test_duration_is_zone_independent(spark):
    df = spark.createDataFrame([("20170412235959500000", "20170413000000250")], "rid string, rnt string")
    for zone in ("UTC", "+08:00", "-05:30"):
        got = df.select(records.duration_millis(F.col("rid"), F.col("rnt"), zone).alias("d")).first().d
        assert got == 750


def test_whitespace_tokens(spark):
    df = spark.createDataFrame([(" a\tb  c\r",), ("",), ("   ",), ("x",)], "s string")
    got = [r.t for r in df.select(whitespace_tokens(F.col("s")).alias("t")).collect()]
    assert got == [["a", "b", "c"], [], [], ["x"]]


def test_province_dimension_last_line_wins(spark, dim):
    got = {r.province_code: r.province for r in dim.collect()}
    assert got == {"100": "北京", "200": "广东", "210": "上海"}


def test_province_code_conflicts(spark):
    lines = spark.createDataFrame(PROVINCE_LINES + [(7, "100 Third")], "line_no bigint, line string")
    rows = province_code_conflicts(lines).collect()
    assert [(r.province_code, r.lines, r.current_name, r.stale_names) for r in rows] == [
        ("100", 3, "Third", ["Old", "北京"])
    ]


def test_one_token_line_fails(spark):
    lines = spark.createDataFrame([(1, "100 北京"), (2, "200")], "line_no bigint, line string")
    with pytest.raises(Exception, match="no name"):
        province_tokens(lines).collect()


def test_golden_facts(spark, dim):
    got = facts.recharge_facts(make_log(spark, GOLDEN), dim).orderBy("offset").collect()
    rows = [(r.day_key, r.hour_key, r.minute_key, r.province, r.amount, r.success, r.duration_ms) for r in got]
    assert rows == [
        ("20170412", "2017041203", "201704120300", "北京", 3000.0, 1, 1607),
        ("20170412", "2017041203", "201704120300", "北京", 5000.0, 1, 200),
        ("20170412", "2017041203", "201704120301", "北京", 0.0, 0, 1000),
        ("20170412", "2017041203", "201704120359", "广东", 0.0, 0, 2),
        ("20170412", "2017041204", "201704120400", "广东", 1000.5, 1, -1000),
        ("20170412", "2017041223", "201704122359", "上海", 100.0, 1, 750),
        ("20170413", "2017041300", "201704130000", "上海", 700.0, 1, 0),
    ]


def test_copies_count_once_but_resent_values_count_twice(spark, dim):
    log = make_log(spark, [GOLDEN[0], GOLDEN[0]])
    copy = log.where("offset = 0")
    got = facts.recharge_facts(log.unionByName(copy), dim)
    assert got.count() == 2


def test_reject_reasons(spark, dim):
    base = '"requestId":"20170412030013393282687799171031","receiveNotifyTime":"20170412030015000"'
    # Invented malformed and incomplete messages, one per reason.
    values = {
        0: "{bad",
        1: "[1,2]",
        2: None,
        3: "{}",
        4: '{"serviceName":null}',
        5: '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"1",' + '"requestId":"20170412030013393282687799171031","provinceCode":"100"}',
        6: '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"abc",' + base + ',"provinceCode":"100"}',
        7: '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"NaN",' + base + ',"provinceCode":"100"}',
        8: '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000",' + base + ',"provinceCode":"100"}',
        9: '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"5",' + base + ',"provinceCode":"999"}',
        10: '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"5",' + base + ',"provinceCode":" 100"}',
        11: '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"5","requestId":"2017041203001","receiveNotifyTime":"20170412030015000","provinceCode":"100"}',
        12: '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"5","requestId":"20171312030013393282687799171031","receiveNotifyTime":"20170412030015000","provinceCode":"100"}',
        13: '{"serviceName":"reChargeNotifyReq","bussinessRst":"0000","chargefee":"5",' + '"requestId":"20170412030013393282687799171031","receiveNotifyTime":"201704120300150000","provinceCode":"100"}',
        14: '{"serviceName":" reChargeNotifyReq","bussinessRst":"x"}',
        15: '{"serviceName":"reChargeNotifyReq","bussinessRst":"9999","chargefee":"abc",' + base + ',"provinceCode":100}',
        16: '{"serviceName":"queryBalanceReq"}',
    }
    log = make_log(spark, [values[i] for i in range(len(values))])
    got = {r.offset: r.reject_reason for r in facts.validate_recharge_records(log, dim).collect()}
    assert got == {
        0: "malformed_json",
        1: "malformed_json",
        2: "malformed_json",
        3: "missing_service",
        4: "missing_service",
        5: "missing_field",
        6: "bad_fee",
        7: "bad_fee",
        8: "bad_fee",
        9: "unknown_province",
        10: "unknown_province",
        11: "bad_timestamp",
        12: "bad_timestamp",
        13: "bad_timestamp",
    }
    kept = facts.recharge_facts(log, dim).collect()
    assert [(r.offset, r.success, r.amount) for r in kept] == [(15, 0, 0.0)]


def test_fail_mode_stops_on_first_reject(spark, dim):
    log = make_log(spark, GOLDEN[:2] + ["{bad"])
    with pytest.raises(Exception, match="rejected record"):
        facts.recharge_facts(log, dim, on_error="fail").collect()


def test_other_topics_are_ignored(spark, dim):
    log = make_log(spark, GOLDEN[:3], topic="topup-events-audit")
    assert facts.recharge_facts(log, dim).count() == 0


def test_per_record_steps(spark, dim):
    log = make_log(spark, GOLDEN)
    parsed = records.parse_log_json(log)
    assert parsed.where("parsed").count() == 8
    notify = records.filter_recharge_notify(records.with_parsed_fields(log))
    assert notify.count() == 7
    outcome = {r.offset: (r.success, r.amount) for r in records.classify_outcome(notify).collect()}
    assert outcome[3] == (0, 0.0) and outcome[4] == (1, 1000.5)
    looked = {r.offset: r.province for r in records.province_lookup(notify, dim).collect()}
    assert looked[0] == "北京" and looked[6] == "上海"
    keys = records.time_bucket_keys(notify).where("offset = 6").first()
    assert (keys.day_key, keys.hour_key, keys.minute_key) == ("20170413", "2017041300", "201704130000")
