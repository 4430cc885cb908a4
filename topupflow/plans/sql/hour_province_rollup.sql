SELECT CASE grouping(day_key, hour_key, province)
           WHEN 0 THEN 'hour_province' WHEN 1 THEN 'hour' WHEN 3 THEN 'day' ELSE 'total' END AS level,
       day_key, hour_key, province, count(*)::BIGINT AS orders, sum(success)::BIGINT AS successes,
       (count(*) - sum(success))::BIGINT AS failures, sum(amount)::DOUBLE AS amount
FROM facts
GROUP BY ROLLUP (day_key, hour_key, province)
