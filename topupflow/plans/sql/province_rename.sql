WITH listed AS (
    SELECT regexp_split_to_array(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+') AS toks
    FROM province_lines
),
renamed AS (
    SELECT toks[2] AS old_name, min(province) AS new_name
    FROM listed JOIN dim ON toks[1] = province_code
    WHERE toks[2] NOT IN (SELECT province FROM dim)
    GROUP BY 1
    HAVING count(DISTINCT province) = 1
)
SELECT hash_key, CASE WHEN new_name IS NULL THEN field ELSE substr(field, 1, 10) || new_name END AS field,
       sum(coalesce(value, 0.0))::DOUBLE AS value
FROM stored_counters LEFT JOIN renamed
  ON regexp_full_match(hash_key, '[0-9]{8}hour') AND regexp_matches(field, '^[0-9]{10}') AND substr(field, 11) = old_name
GROUP BY ALL
