SELECT "partition", "offset", value, reject_reason FROM classified WHERE reject_reason IS NOT NULL
