SELECT "partition", "offset", code AS provinceCode, province
FROM timed WHERE lower(svc) = 'rechargenotifyreq'
