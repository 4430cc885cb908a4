SELECT "partition", "offset", day_key, hour_key, minute_key, province, amount, success, duration_ms FROM facts
