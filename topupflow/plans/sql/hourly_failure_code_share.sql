SELECT hour_key, result_code, count(*)::BIGINT AS failures,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_key) AS share
FROM facts WHERE success = 0
GROUP BY 1, 2
