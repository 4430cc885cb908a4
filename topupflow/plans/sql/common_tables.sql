-- Shared derived tables for the reference queries, in DuckDB SQL over the
-- stored tables. Facts are derived here independently of the Spark code:
-- strict JSON via json_valid/json_type, fields via json_extract_string,
-- times via a validated cast of the 17 digits.
dim AS (
    SELECT toks[1] AS province_code, arg_max(toks[2], line_no) AS province
    FROM (
        SELECT line_no,
               regexp_split_to_array(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+') AS toks
        FROM province_lines
    )
    WHERE toks[1] <> ''
    GROUP BY 1
),
positions AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
    FROM recharge_log
    WHERE topic = 'topup-events'
),
parsed AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
    FROM positions
),
fields AS (
    SELECT "partition", "offset", "timestamp", value, is_object,
           CASE WHEN is_object THEN json_extract_string(value, '$.serviceName') END AS svc,
           CASE WHEN is_object THEN json_extract_string(value, '$.bussinessRst') END AS rst,
           CASE WHEN is_object THEN json_extract_string(value, '$.chargefee') END AS fee,
           CASE WHEN is_object THEN json_extract_string(value, '$.requestId') END AS rid,
           CASE WHEN is_object THEN json_extract_string(value, '$.receiveNotifyTime') END AS rnt,
           CASE WHEN is_object THEN json_extract_string(value, '$.provinceCode') END AS code
    FROM parsed
),
timed AS (
    SELECT f.*, d.province,
           CASE WHEN regexp_full_match(substr(rid, 1, 17), '[0-9]{17}') AND substr(rid, 1, 4) <> '0000' AND substr(rid, 13, 2) < '60' THEN epoch_ms(try_cast(
               substr(rid, 1, 4) || '-' || substr(rid, 5, 2) || '-' || substr(rid, 7, 2) || ' ' ||
               substr(rid, 9, 2) || ':' || substr(rid, 11, 2) || ':' || substr(rid, 13, 2) || '.' ||
               substr(rid, 15, 3) AS TIMESTAMP)) END AS start_ms,
           CASE WHEN regexp_full_match(rnt, '[0-9]{17}') AND substr(rnt, 1, 4) <> '0000' AND substr(rnt, 13, 2) < '60' THEN epoch_ms(try_cast(
               substr(rnt, 1, 4) || '-' || substr(rnt, 5, 2) || '-' || substr(rnt, 7, 2) || ' ' ||
               substr(rnt, 9, 2) || ':' || substr(rnt, 11, 2) || ':' || substr(rnt, 13, 2) || '.' ||
               substr(rnt, 15, 3) AS TIMESTAMP)) END AS end_ms
    FROM fields f
    LEFT JOIN dim d ON f.code = d.province_code AND lower(f.svc) = 'rechargenotifyreq'
),
classified AS (
    SELECT *,
           CASE
               WHEN NOT is_object THEN 'malformed_json'
               WHEN svc IS NULL THEN 'missing_service'
               WHEN lower(svc) <> 'rechargenotifyreq' THEN NULL
               WHEN rst IS NULL OR rid IS NULL OR rnt IS NULL OR code IS NULL THEN 'missing_field'
               WHEN rst = '0000' AND NOT coalesce(regexp_full_match(fee, '-?[0-9]+(\.[0-9]+)?'), false) THEN 'bad_fee'
               WHEN province IS NULL THEN 'unknown_province'
               WHEN start_ms IS NULL OR end_ms IS NULL THEN 'bad_timestamp'
           END AS reject_reason,
           coalesce(lower(svc) = 'rechargenotifyreq', false) AS is_notify
    FROM timed
),
facts AS (
    SELECT "partition", "offset",
           substr(rid, 1, 8) AS day_key,
           substr(rid, 1, 10) AS hour_key,
           substr(rid, 1, 12) AS minute_key,
           province,
           CASE WHEN rst = '0000' THEN CAST(fee AS DOUBLE) ELSE 0.0 END AS amount,
           CAST(rst = '0000' AS BIGINT) AS success,
           CAST(end_ms - start_ms AS BIGINT) AS duration_ms,
           rid AS request_id,
           rst AS result_code,
           "timestamp"
    FROM classified
    WHERE is_notify AND reject_reason IS NULL
),
ledger_entries AS (
    SELECT DISTINCT group_id,
           regexp_extract(field, '^(.*)-([0-9]+)$', 1) AS topic,
           CAST(regexp_extract(field, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS "partition",
           CAST(value AS BIGINT) AS next_offset
    FROM offset_ledger
),
stored_counters AS (
    SELECT hash_key, field,
           CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trim(value) AS DOUBLE) END AS value
    FROM (SELECT DISTINCT ON (hash_key, field) hash_key, field, value FROM counter_store)
),
counter_rows AS (
    SELECT day_key AS hash_key, 'count' AS field, count(*)::DOUBLE AS value FROM facts GROUP BY day_key
    UNION ALL
    SELECT day_key, 'money', sum(amount)::DOUBLE FROM facts GROUP BY day_key
    UNION ALL
    SELECT day_key, 'success', sum(success)::DOUBLE FROM facts GROUP BY day_key
    UNION ALL
    SELECT substr(minute_key, 1, 8) || 'minute', minute_key, count(*)::DOUBLE FROM facts GROUP BY minute_key
    UNION ALL
    SELECT substr(hour_key, 1, 8) || 'hour', hour_key || province, (count(*) - sum(success))::DOUBLE
    FROM facts GROUP BY hour_key, province
),
top_ranked AS (
    SELECT hour_key, rank, province, orders, success_rate FROM (
        SELECT hour_key, province, count(*)::BIGINT AS orders,
               floor((20 * sum(success) + count(*)) / (2 * count(*)))::BIGINT / 10.0 AS success_rate,
               row_number() OVER (PARTITION BY hour_key ORDER BY count(*) DESC, province) AS rank
        FROM facts GROUP BY 1, 2
    ) WHERE rank <= 10
),
wide_rows AS (
    SELECT CAST(hour_key AS BIGINT) AS hourtime,
           max(province) FILTER (WHERE rank = 1) AS pro_one,
           max(success_rate) FILTER (WHERE rank = 1) AS succrate_one,
           max(province) FILTER (WHERE rank = 2) AS pro_two,
           max(success_rate) FILTER (WHERE rank = 2) AS succrate_two,
           max(province) FILTER (WHERE rank = 3) AS pro_three,
           max(success_rate) FILTER (WHERE rank = 3) AS succrate_three,
           max(province) FILTER (WHERE rank = 4) AS pro_four,
           max(success_rate) FILTER (WHERE rank = 4) AS succrate_four,
           max(province) FILTER (WHERE rank = 5) AS pro_five,
           max(success_rate) FILTER (WHERE rank = 5) AS succrate_five,
           max(province) FILTER (WHERE rank = 6) AS pro_six,
           max(success_rate) FILTER (WHERE rank = 6) AS succrate_six,
           max(province) FILTER (WHERE rank = 7) AS pro_seven,
           max(success_rate) FILTER (WHERE rank = 7) AS succrate_seven,
           max(province) FILTER (WHERE rank = 8) AS pro_eight,
           max(success_rate) FILTER (WHERE rank = 8) AS succrate_eight,
           max(province) FILTER (WHERE rank = 9) AS pro_nine,
           max(success_rate) FILTER (WHERE rank = 9) AS succrate_nine,
           max(province) FILTER (WHERE rank = 10) AS pro_ten,
           max(success_rate) FILTER (WHERE rank = 10) AS succrate_ten
    FROM top_ranked GROUP BY hour_key
)
