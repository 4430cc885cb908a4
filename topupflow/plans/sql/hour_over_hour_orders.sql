WITH hourly AS (SELECT hour_key, count(*)::BIGINT AS orders FROM facts GROUP BY 1)
SELECT h.hour_key, h.orders, coalesce(p.orders, 0)::BIGINT AS prev_orders,
       (h.orders - coalesce(p.orders, 0))::BIGINT AS change
FROM hourly h
LEFT JOIN hourly p
  ON p.hour_key = strftime(strptime(h.hour_key, '%Y%m%d%H') - INTERVAL 1 HOUR, '%Y%m%d%H')
