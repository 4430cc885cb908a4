"""Text rules at their edges; the messages are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from topupflow.functions.json_fields import parse_json_object
from topupflow.functions.text import is_decimal_text
from topupflow.functions.timefmt import compact_epoch_millis
from topupflow.operators.reports import hour_over_hour_orders
from topupflow.streaming.source import starting_offsets_json


@pytest.mark.parametrize(
    ("value", "fee"),
    [
        ('{"chargefee":10000000.5}', "10000000.5"),
        ('{"chargefee":0.0001}', "0.0001"),
        ('{"chargefee":5000}', "5000"),
        ('{"chargefee":"1E3"}', "1E3"),
        ('{"chargefee":"7","~end":1}', "7"),
    ],
)
def test_numbers_keep_their_digits(spark, value, fee):
    got = spark.createDataFrame([(value,)], "value string").select(parse_json_object("value").alias("p")).first().p
    assert got.parsed and got.chargefee == fee


@pytest.mark.parametrize("value", ['{"a":1},{"~end":1}] junk', '{"a":1} junk', '{"a":1}{"b":2}', "[]", "null", "", "{"])
def test_anything_but_one_object_is_not_parsed(spark, value):
    got = spark.createDataFrame([(value,)], "value string").select(parse_json_object("value").alias("p")).first().p
    assert not got.parsed


def test_a_closing_line_feed_is_not_part_of_a_number_or_time(spark):
    row = spark.createDataFrame([("5000\n", "20260301000000000\n")], "fee string, time string")
    assert row.select(is_decimal_text(F.col("fee")), compact_epoch_millis(F.col("time"))).first()[:] == (False, None)


def test_previous_hour_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        facts = spark.createDataFrame([("2026030801",), ("2026030802",), ("2026030803",)], "hour_key string")
        got = {r.hour_key: r.prev_orders for r in hour_over_hour_orders(facts).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"2026030801": 0, "2026030802": 1, "2026030803": 1}


def test_partitions_without_a_stored_offset_start_from_the_earliest(spark):
    ledger = spark.createDataFrame([("g", "t", 1, 40)], "group_id string, topic string, partition int, next_offset long")
    assert json.loads(starting_offsets_json(ledger, "g", "t", partitions=3)) == {"t": {"0": -2, "1": 40, "2": -2}}


def test_numbers_keep_their_literal(spark):
    """Made-up messages with unquoted numbers, also beside strings and nested fields of the same name."""
    from topupflow.functions.json_fields import parse_json_object

    cases = {
        '{"chargefee": 1000.50}': "1000.50",
        '{"chargefee":1e3,"x":1}': "1e3",
        '{"chargefee":-0.10 }': "-0.10",
        '{"chargefee":1000}': "1000",
        '{"chargefee":"1000.50"}': "1000.50",
        '{"gateway":{"chargefee":5.0},"chargefee":"7.10"}': "7.10",
        '{"chargefee":12345678901234567890}': "12345678901234567890",
    }
    rows = spark.createDataFrame([(v,) for v in cases], "value string").select("value", parse_json_object("value").alias("p"))
    assert {r.value: r.p.chargefee for r in rows.collect()} == cases
