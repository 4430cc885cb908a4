SELECT day_key, rank, "partition", "offset", province, duration_ms FROM (
    SELECT day_key, "partition", "offset", province, duration_ms,
           row_number() OVER (PARTITION BY day_key ORDER BY duration_ms DESC, "partition", "offset") AS rank
    FROM facts
) WHERE rank <= 5
