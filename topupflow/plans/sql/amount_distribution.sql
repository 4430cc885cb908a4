SELECT day_key, amount, count(*)::BIGINT AS recharges FROM facts WHERE success = 1 GROUP BY 1, 2
