SELECT day_key, row_number() OVER (PARTITION BY day_key ORDER BY amount DESC, orders DESC, province) AS rank,
       province, amount, orders
FROM (
    SELECT day_key, province, sum(amount)::DOUBLE AS amount, count(*)::BIGINT AS orders FROM facts GROUP BY 1, 2
)
