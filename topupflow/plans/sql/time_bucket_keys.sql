SELECT "partition", "offset", substr(rid, 1, 8) AS day_key, substr(rid, 1, 10) AS hour_key,
       substr(rid, 1, 12) AS minute_key
FROM fields WHERE lower(svc) = 'rechargenotifyreq' AND rid IS NOT NULL
