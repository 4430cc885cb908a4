SELECT 'topup-report' AS group_id, topic, "partition", (max("offset") + 1)::BIGINT AS until_offset
FROM recharge_log WHERE topic = 'topup-events' GROUP BY topic, "partition"
