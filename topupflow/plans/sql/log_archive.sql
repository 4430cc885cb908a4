SELECT topic, strftime("timestamp" AT TIME ZONE 'UTC' + INTERVAL 8 HOUR, '%Y%m%d') AS arrival_day,
       count(*) AS records, count(key) AS keyed_records, count(*) - count(value) AS null_values,
       coalesce(sum(octet_length(encode(value))), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM recharge_log)
GROUP BY ALL
