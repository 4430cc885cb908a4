SELECT p."partition", p."offset", p."timestamp", p.value
FROM positions p
LEFT JOIN ledger_entries l
  ON l.group_id = 'topup-report' AND l.topic = 'topup-events' AND l."partition" = p."partition"
WHERE l.next_offset IS NULL OR p."offset" >= l.next_offset
