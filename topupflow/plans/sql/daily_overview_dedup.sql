SELECT day_key, count(*)::BIGINT AS orders, sum(amount)::DOUBLE AS amount,
       sum(success)::BIGINT AS successes, sum(duration_ms)::BIGINT AS duration_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY "partition", "offset") AS rn FROM facts
) WHERE rn = 1
GROUP BY 1
