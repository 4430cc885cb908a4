SELECT day_key, count(*)::BIGINT AS facts,
       count(*) FILTER (WHERE lateness_ms > 3600000)::BIGINT AS late_facts,
       max(lateness_ms)::BIGINT AS max_lateness_ms
FROM (
    SELECT day_key,
           epoch_ms("timestamp") - (epoch_ms(CAST(
               substr(request_id, 1, 4) || '-' || substr(request_id, 5, 2) || '-' || substr(request_id, 7, 2) || ' ' ||
               substr(request_id, 9, 2) || ':' || substr(request_id, 11, 2) || ':' || substr(request_id, 13, 2) || '.' ||
               substr(request_id, 15, 3) AS TIMESTAMP)) - 8 * 3600000) AS lateness_ms
    FROM facts
)
GROUP BY 1
