"""From raw topic records to validated recharge facts, with a reason for every reject.

One pass classifies each record: it is parsed once, the province is looked up
through a broadcast of the (size-checked) dimension, and a single ``when``
chain assigns the first reason that applies:

1. ``malformed_json``   value null or not one JSON object
2. ``missing_service``  no ``serviceName`` (or JSON null)
   (records of other services stop here: neither kept nor rejected)
3. ``missing_field``    ``bussinessRst``, ``requestId``, ``receiveNotifyTime`` or ``provinceCode`` absent or null
4. ``bad_fee``          a success whose fee is not a plain decimal number
5. ``unknown_province`` the code matches no code of the dimension
6. ``bad_timestamp``    request or notification time not a real ``yyyyMMddHHmmssSSS``

Everything up to here is narrow (no shuffle). Repeated deliveries of a
position are removed last, on the small fact projection rather than on the raw
JSON text, so the one shuffle before the reports carries a few short columns.
Rows delivered at the same (topic, partition, offset) are copies of one
record, so their projections are identical and a ``distinct`` removes them: a
hash aggregate, where keeping the first row per key would need sort-based
aggregation of string buffers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.functions.text import is_decimal_text
from topupflow.operators.lookup import join_province_lookup
from topupflow.operators.records import (
    SUCCESS_CODE,
    bucket_columns,
    compact_epoch_millis,
    is_recharge_notify,
    request_start_millis,
    success_amount,
    success_flag,
    with_parsed_fields,
)
from topupflow.schemas import DEFAULT_TOPIC

REJECT_REASONS = (
    "malformed_json",
    "missing_service",
    "missing_field",
    "bad_fee",
    "unknown_province",
    "bad_timestamp",
)

FACT_COLUMNS = (
    "partition",
    "offset",
    "day_key",
    "hour_key",
    "minute_key",
    "province",
    "amount",
    "success",
    "duration_ms",
)

# Record details some reports need besides the facts, by their names in a classification.
RECORD_DETAILS = {"requestId": "request_id", "bussinessRst": "result_code", "timestamp": "timestamp"}
DETAIL_COLUMNS = FACT_COLUMNS + tuple(RECORD_DETAILS.values())


def classify_records(
    log: DataFrame,
    dim: DataFrame,
    topic: str | None = DEFAULT_TOPIC,
    zone: str = "UTC",
    dim_rows: int | None = None,
) -> DataFrame:
    """Every record of ``topic`` with its parsed fields, fact columns and ``reject_reason``.

    ``is_notify`` marks recharge notifications; a fact is a notification whose
    ``reject_reason`` is null. ``zone`` is the fixed zone both times are read
    in; durations do not depend on it for any fixed-offset zone. ``dim_rows``
    is a known upper bound on the dimension's rows (it spares counting it).
    """
    records = log.where(F.col("topic") == topic) if topic else log
    parsed = with_parsed_fields(
        records.select("topic", "partition", "offset", "timestamp", "value")
    ).withColumn("is_notify", is_recharge_notify(F.col("serviceName")))
    # Only notifications need the lookup; other records join on a null key. Times are read
    # below the join, where each is worked out once however many columns and filters use it.
    keyed = parsed.select(
        "*",
        F.when(F.col("is_notify"), F.col("provinceCode")).alias("_code"),
        request_start_millis(F.col("requestId"), zone).alias("_start_ms"),
        compact_epoch_millis(F.col("receiveNotifyTime"), zone).alias("_end_ms"),
    )
    looked_up = join_province_lookup(keyed, dim, code_col="_code", dim_rows=dim_rows)

    start_ms, end_ms = F.col("_start_ms"), F.col("_end_ms")
    is_success = F.coalesce(F.col("bussinessRst") == SUCCESS_CODE, F.lit(False))
    missing = (
        F.col("bussinessRst").isNull()
        | F.col("requestId").isNull()
        | F.col("receiveNotifyTime").isNull()
        | F.col("provinceCode").isNull()
    )
    reason = (
        F.when(~F.col("parsed"), F.lit("malformed_json"))
        .when(F.col("serviceName").isNull(), F.lit("missing_service"))
        .when(~F.col("is_notify"), F.lit(None).cast("string"))
        .when(missing, F.lit("missing_field"))
        .when(is_success & ~is_decimal_text(F.col("chargefee")), F.lit("bad_fee"))
        .when(F.col("province").isNull(), F.lit("unknown_province"))
        .when(start_ms.isNull() | end_ms.isNull(), F.lit("bad_timestamp"))
    )
    return looked_up.select(
        "*",
        reason.alias("reject_reason"),
        *bucket_columns(F.col("requestId")),
        success_amount(F.col("bussinessRst"), F.col("chargefee")).alias("amount"),
        success_flag(F.col("bussinessRst")).alias("success"),
        (end_ms - start_ms).alias("duration_ms"),
    ).drop("_code", "_start_ms", "_end_ms")


def slim_classification(classified: DataFrame) -> DataFrame:
    """What facts and the quarantine need from a classification, raw text for rejects only.

    Persisting or checkpointing this instead of the full classification keeps
    the raw message text (the bulk of the log) out of storage except for the
    few rejected records the quarantine must show.
    """
    return classified.select(
        "partition",
        "offset",
        "timestamp",
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        "reject_reason",
        "is_notify",
        "day_key",
        "hour_key",
        "minute_key",
        "province",
        "amount",
        "success",
        "duration_ms",
        "requestId",
        "bussinessRst",
    )


def _fact_filter(on_error: str) -> F.Column:
    """Keep valid notifications; with ``fail`` a rejected record raises instead.

    In fail mode the check and the selection are one ``CASE`` so the optimizer
    cannot evaluate a cheaper conjunct first and skip the raise.
    """
    if on_error == "fail":
        return F.when(
            F.col("reject_reason").isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("rejected record at partition "),
                    F.col("partition").cast("string"),
                    F.lit(" offset "),
                    F.col("offset").cast("string"),
                    F.lit(": "),
                    F.col("reject_reason"),
                )
            ),
        ).otherwise(F.col("is_notify"))
    # One CASE rather than ``is_notify AND reason IS NULL``: a separate
    # ``is_notify`` conjunct would be pushed below the projection, where it
    # would parse every record's JSON a second time.
    return F.when(F.col("reject_reason").isNull(), F.col("is_notify")).otherwise(F.lit(False))


def fact_details(
    classified: DataFrame, on_error: str = "quarantine", dedupe: bool = True
) -> DataFrame:
    """Valid notifications as facts plus ``request_id``, ``result_code`` and ``timestamp``.

    ``on_error="quarantine"`` leaves rejected records out (see
    :func:`rejected_records`); ``"fail"`` stops the job on the first one.
    ``dedupe`` collapses repeated deliveries of one (partition, offset). Details that
    were dropped from ``classified`` are left out.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    facts = classified.where(_fact_filter(on_error)).select(
        *FACT_COLUMNS[:-1],
        F.col("duration_ms").cast("bigint").alias("duration_ms"),
        *[F.col(source).alias(name) for source, name in RECORD_DETAILS.items() if source in classified.columns],
    )
    return facts.distinct() if dedupe else facts


def recharge_facts(
    log: DataFrame,
    dim: DataFrame,
    topic: str | None = DEFAULT_TOPIC,
    zone: str = "UTC",
    on_error: str = "quarantine",
    dedupe: bool = True,
) -> DataFrame:
    """One validated fact row per recharge notification of ``topic``.

    Columns: partition, offset, day_key, hour_key, minute_key, province,
    amount, success, duration_ms.
    """
    classified = classify_records(log, dim, topic, zone)
    return fact_details(classified, on_error, dedupe).select(*FACT_COLUMNS)


def rejected_records(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """The quarantine: ``partition, offset, value, reject_reason`` for every rejected record."""
    rejected = classified.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "value", "reject_reason"
    )
    return rejected.distinct() if dedupe else rejected


def validate_recharge_records(
    log: DataFrame, dim: DataFrame, topic: str | None = DEFAULT_TOPIC, zone: str = "UTC"
) -> DataFrame:
    """Every rejected record of ``topic`` with the first reason that applies."""
    return rejected_records(classify_records(log, dim, topic, zone))
