WITH stored AS (
    SELECT topic, "partition", next_offset AS stored_offset FROM ledger_entries WHERE group_id = 'topup-report'
),
per_partition AS (
    SELECT p.topic, p."partition", max(p."offset") + 1 AS end_offset,
           count(*) FILTER (WHERE s.stored_offset IS NULL OR p."offset" >= s.stored_offset) AS pending
    FROM (SELECT DISTINCT topic, "partition", "offset" FROM recharge_log) p
    LEFT JOIN stored s ON s.topic = p.topic AND s."partition" = p."partition"
    GROUP BY 1, 2
)
SELECT coalesce(a.topic, s.topic) AS topic, coalesce(a."partition", s."partition") AS "partition",
       s.stored_offset::BIGINT AS stored_offset, a.end_offset::BIGINT AS end_offset,
       coalesce(a.pending, 0)::BIGINT AS pending
FROM per_partition a
FULL OUTER JOIN stored s ON a.topic = s.topic AND a."partition" = s."partition"
