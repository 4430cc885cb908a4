SELECT "partition", "offset", CAST(rst = '0000' AS BIGINT) AS success,
       CASE WHEN rst = '0000' THEN CASE WHEN regexp_full_match(fee, '-?[0-9]+(\.[0-9]+)?') THEN CAST(fee AS DOUBLE) END
            ELSE 0.0 END AS amount
FROM fields WHERE lower(svc) = 'rechargenotifyreq' AND rst IS NOT NULL
