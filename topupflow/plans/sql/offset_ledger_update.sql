WITH run AS (
    SELECT topic, "partition", max("offset") + 1 AS until_offset
    FROM recharge_log WHERE topic = 'topup-events' GROUP BY 1, 2
),
stored AS (SELECT topic, "partition", next_offset FROM ledger_entries WHERE group_id = 'topup-report')
SELECT 'topup-report' AS group_id, coalesce(r.topic, s.topic) AS topic,
       coalesce(r."partition", s."partition") AS "partition",
       greatest(r.until_offset, s.next_offset)::BIGINT AS until_offset
FROM run r
FULL OUTER JOIN stored s ON r.topic = s.topic AND r."partition" = s."partition"
