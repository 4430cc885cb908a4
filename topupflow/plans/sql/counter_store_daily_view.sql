SELECT hash_key AS day_key,
       max(CASE WHEN field = 'count' THEN whole END) AS orders,
       max(CASE WHEN field = 'money' THEN number END) AS amount,
       max(CASE WHEN field = 'success' THEN whole END) AS successes
FROM (
    SELECT hash_key, field,
           CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trim(value) AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN try_cast(trim(value) AS BIGINT)
                WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trunc(try_cast(trim(value) AS DOUBLE)) AS BIGINT) END AS whole
    FROM (SELECT DISTINCT ON (hash_key, field) hash_key, field, value FROM counter_store)
    WHERE regexp_full_match(hash_key, '[0-9]{8}')
)
GROUP BY hash_key
