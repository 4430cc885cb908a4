SELECT hour_key, sum(success)::BIGINT AS successes, sum(amount)::DOUBLE AS amount FROM facts GROUP BY 1
