SELECT minute_key, count(*)::BIGINT AS orders FROM facts GROUP BY 1
