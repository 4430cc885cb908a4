SELECT day_key, count(*)::BIGINT AS orders, sum(success)::BIGINT AS successes,
       sum(success) / count(*) AS success_rate
FROM facts GROUP BY 1
