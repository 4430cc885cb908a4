SELECT day_key, minute_key, orders FROM (
    SELECT substr(minute_key, 1, 8) AS day_key, minute_key, count(*)::BIGINT AS orders,
           row_number() OVER (PARTITION BY substr(minute_key, 1, 8) ORDER BY count(*) DESC, minute_key) AS rn
    FROM facts GROUP BY minute_key
) WHERE rn = 1
