"""DataFrame -> DataFrame operators: records to facts, reports, rankings, counters, offsets."""
from topupflow.operators.facts import (
    DETAIL_COLUMNS,
    FACT_COLUMNS,
    REJECT_REASONS,
    classify_records,
    fact_details,
    recharge_facts,
    rejected_records,
    slim_classification,
    validate_recharge_records,
)
from topupflow.operators.lookup import broadcast_if_small, join_province_lookup
from topupflow.operators.offsets import end_offsets, merge_ledger, offset_ledger_update, partition_lag
from topupflow.operators.ranking import (
    bottom_provinces_per_hour,
    rank_provinces,
    ranking_list,
    ranking_table_exploded,
    ranking_wide_rows,
    rounded_rate,
    top_provinces_per_hour,
)
from topupflow.operators.records import (
    classify_outcome,
    filter_recharge_notify,
    parse_log_json,
    province_lookup,
    recharge_duration,
    time_bucket_keys,
    with_parsed_fields,
)
from topupflow.operators.reports import (
    amount_distribution,
    daily_overview,
    daily_overview_dedup,
    daily_success_rate,
    distinct_requests_per_day,
    duplicate_request_report,
    failure_code_counts,
    hour_over_hour_orders,
    hour_province_failures,
    hour_province_rollup,
    hour_province_success_rate,
    hourly_failure_code_share,
    hourly_revenue,
    late_arrival_report,
    minute_orders,
    processing_time_percentiles,
    province_daily_revenue,
    province_daily_success_trend,
    province_hour_processing_time,
)
from topupflow.operators.toplists import (
    daily_province_rank,
    peak_minute_per_day,
    slowest_recharges_per_day,
)

__all__ = [name for name in dir() if not name.startswith("_")]
