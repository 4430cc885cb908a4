"""Per-record steps from a raw topic record to the pieces of a fact.

Each step is a ``DataFrame -> DataFrame`` transform over built-in expressions,
usable on batch frames and streaming micro-batches alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions.json_fields import REPORT_FIELDS, parse_json_object
from topupflow.functions.text import is_decimal_text
from topupflow.functions.timefmt import compact_epoch_millis
from topupflow.operators.lookup import join_province_lookup

# The record kind the reports count, compared without regard to letter case.
NOTIFY_SERVICE = "reChargeNotifyReq"
# The one result code that means success, compared exactly.
SUCCESS_CODE = "0000"


def with_parsed_fields(records: DataFrame) -> DataFrame:
    """Add ``parsed`` and the six report fields parsed from ``value``."""
    kept = [c for c in records.columns if c not in ("parsed",) + REPORT_FIELDS]
    return records.select(*kept, parse_json_object("value").alias("_json")).select(
        *kept, "_json.*"
    )


def parse_log_json(records: DataFrame) -> DataFrame:
    """``partition, offset, parsed`` and the six fields as text, per record."""
    return with_parsed_fields(records).select("partition", "offset", "parsed", *REPORT_FIELDS)


def is_recharge_notify(service: Column) -> Column:
    """True when the service name equals the notification kind ignoring case (no trimming)."""
    return F.coalesce(F.lower(service) == NOTIFY_SERVICE.lower(), F.lit(False))


def filter_recharge_notify(parsed: DataFrame) -> DataFrame:
    """Keep recharge notifications only; other services and null names drop out."""
    return parsed.where(is_recharge_notify(F.col("serviceName")))


def success_flag(result_code: Column) -> Column:
    """1 when the result code is exactly the success code, else 0."""
    return F.coalesce(result_code == SUCCESS_CODE, F.lit(False)).cast("bigint")


def success_amount(result_code: Column, fee: Column) -> Column:
    """The fee as a double on success (null if it is not a decimal number), else 0.0.

    A failure's fee is never read.
    """
    return F.when(
        F.coalesce(result_code == SUCCESS_CODE, F.lit(False)),
        F.when(is_decimal_text(fee), fee.try_cast("double")),
    ).otherwise(F.lit(0.0))


def classify_outcome(notify: DataFrame) -> DataFrame:
    """``partition, offset, success, amount`` for notifications with a result code."""
    return notify.where(F.col("bussinessRst").isNotNull()).select(
        "partition",
        "offset",
        success_flag(F.col("bussinessRst")).alias("success"),
        success_amount(F.col("bussinessRst"), F.col("chargefee")).alias("amount"),
    )


def request_start_millis(request_id: Column, zone: str = "UTC") -> Column:
    """Epoch milliseconds of the request time: the first 17 characters of the request id."""
    return compact_epoch_millis(F.substring(request_id, 1, 17), zone)


def duration_millis(request_id: Column, notify_time: Column, zone: str = "UTC") -> Column:
    """Signed milliseconds from request time to notification time, null if either is invalid."""
    return compact_epoch_millis(notify_time, zone) - request_start_millis(request_id, zone)


def recharge_duration(notify: DataFrame, zone: str = "UTC") -> DataFrame:
    """``partition, offset, duration_ms`` per notification (null when a time is invalid)."""
    return notify.select(
        "partition",
        "offset",
        duration_millis(F.col("requestId"), F.col("receiveNotifyTime"), zone).alias("duration_ms"),
    )


def bucket_columns(request_id: Column) -> list[Column]:
    """Day, hour and minute keys: 8, 10 and 12 leading characters of the request id."""
    return [
        F.substring(request_id, 1, 8).alias("day_key"),
        F.substring(request_id, 1, 10).alias("hour_key"),
        F.substring(request_id, 1, 12).alias("minute_key"),
    ]


def time_bucket_keys(notify: DataFrame) -> DataFrame:
    """``partition, offset, day_key, hour_key, minute_key`` by request time, no zone applied."""
    return notify.where(F.col("requestId").isNotNull()).select(
        "partition", "offset", *bucket_columns(F.col("requestId"))
    )


def province_lookup(notify: DataFrame, dim: DataFrame) -> DataFrame:
    """``partition, offset, provinceCode, province`` with null for unknown codes."""
    return join_province_lookup(
        notify.select("partition", "offset", "provinceCode"), dim
    ).select("partition", "offset", "provinceCode", "province")
