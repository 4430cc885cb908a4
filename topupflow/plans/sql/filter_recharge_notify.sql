SELECT "partition", "offset", svc AS serviceName, rst AS bussinessRst, fee AS chargefee,
       rid AS requestId, rnt AS receiveNotifyTime, code AS provinceCode
FROM fields WHERE lower(svc) = 'rechargenotifyreq'
