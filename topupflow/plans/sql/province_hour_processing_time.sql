SELECT hour_key, province, count(*)::BIGINT AS orders, avg(duration_ms)::DOUBLE AS avg_duration_ms,
       max(duration_ms)::BIGINT AS max_duration_ms,
       count(*) FILTER (WHERE duration_ms < 0)::BIGINT AS negative_durations
FROM facts GROUP BY 1, 2
