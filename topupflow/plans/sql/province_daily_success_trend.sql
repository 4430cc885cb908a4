WITH daily AS (
    SELECT province, day_key, count(*)::BIGINT AS orders, sum(success)::BIGINT AS successes
    FROM facts GROUP BY 1, 2
)
SELECT d.day_key, d.province, d.orders,
       d.successes / d.orders AS success_rate,
       p.successes / p.orders AS prev_success_rate,
       d.successes / d.orders - p.successes / p.orders AS change
FROM daily d
LEFT JOIN daily p
  ON p.province = d.province
 AND p.day_key = strftime(strptime(d.day_key, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
