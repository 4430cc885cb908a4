SELECT hash_key, field, sum(coalesce(value, 0.0))::DOUBLE AS value
FROM (SELECT hash_key, field, value FROM stored_counters UNION ALL SELECT hash_key, field, value FROM counter_rows)
GROUP BY hash_key, field
