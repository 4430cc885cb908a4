SELECT request_id, count(*)::BIGINT AS copies,
       arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset
FROM facts GROUP BY 1 HAVING count(*) >= 2
