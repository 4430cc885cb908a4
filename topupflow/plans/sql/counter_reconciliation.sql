WITH common_days AS (
    SELECT hash_key AS day FROM counter_rows WHERE regexp_full_match(hash_key, '[0-9]{8}')
    INTERSECT
    SELECT hash_key FROM stored_counters
),
s AS (
    SELECT hash_key, field, value FROM stored_counters
    WHERE regexp_full_match(hash_key, '[0-9]{8}(minute|hour)?') AND substr(hash_key, 1, 8) IN (SELECT day FROM common_days)
),
c AS (
    SELECT hash_key, field, value FROM counter_rows
    WHERE regexp_full_match(hash_key, '[0-9]{8}(minute|hour)?') AND substr(hash_key, 1, 8) IN (SELECT day FROM common_days)
)
SELECT coalesce(s.hash_key, c.hash_key) AS hash_key, coalesce(s.field, c.field) AS field,
       s.value AS stored, c.value AS computed, coalesce(c.value, 0.0) - coalesce(s.value, 0.0) AS diff
FROM s FULL OUTER JOIN c ON s.hash_key = c.hash_key AND s.field = c.field
