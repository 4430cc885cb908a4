SELECT hour_key, province, (count(*) - sum(success))::BIGINT AS failures FROM facts GROUP BY 1, 2
