SELECT day_key, result_code, count(*)::BIGINT AS failures FROM facts WHERE success = 0 GROUP BY 1, 2
