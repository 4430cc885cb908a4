SELECT day_key, count(*)::BIGINT AS orders, sum(amount)::DOUBLE AS amount,
       sum(success)::BIGINT AS successes, sum(duration_ms)::BIGINT AS duration_ms
FROM facts GROUP BY 1
