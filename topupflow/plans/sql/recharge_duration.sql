SELECT "partition", "offset", CAST(end_ms - start_ms AS BIGINT) AS duration_ms
FROM timed WHERE lower(svc) = 'rechargenotifyreq'
