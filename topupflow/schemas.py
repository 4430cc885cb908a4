"""Declared schemas of the stored tables; reads never infer."""

from pyspark.sql import types as T

# Raw records of the message topic, one row per delivered record.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The province file, one row per raw line.
PROVINCE_LINES_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

# Stored consumer positions: hash name, ``<topic>-<partition>``, next offset.
OFFSET_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Key/field/value counter hashes as stored text.
COUNTER_STORE_SCHEMA = T.StructType(
    [
        T.StructField("hash_key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Suffixes of the ranking table's ten province/rate column pairs, in rank order.
RANK_WORDS = ("one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten")

RANKING_TABLE_SCHEMA = T.StructType(
    [T.StructField("hourtime", T.LongType())]
    + [
        field
        for word in RANK_WORDS
        for field in (
            T.StructField(f"pro_{word}", T.StringType()),
            T.StructField(f"succrate_{word}", T.DoubleType()),
        )
    ]
)

RANKING_COLUMNS = tuple(f.name for f in RANKING_TABLE_SCHEMA.fields)

# The main topic of recharge records.
DEFAULT_TOPIC = "topup-events"
