SELECT hour_key, rank, province, orders, success_rate FROM (
    SELECT hour_key, province, count(*)::BIGINT AS orders, sum(success) / count(*) AS success_rate,
           row_number() OVER (PARTITION BY hour_key ORDER BY count(*), province) AS rank
    FROM facts GROUP BY 1, 2
) WHERE rank <= 10
