SELECT reject_reason, count(*)::BIGINT AS records FROM classified WHERE reject_reason IS NOT NULL GROUP BY 1
