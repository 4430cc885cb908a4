WITH named AS (
    SELECT line_no, toks[1] AS province_code, toks[2] AS province
    FROM (
        SELECT line_no,
               regexp_split_to_array(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+') AS toks
        FROM province_lines
    )
    WHERE toks[1] <> ''
),
last_line AS (SELECT province_code, max(line_no) AS last_no FROM named GROUP BY 1)
SELECT n.province_code, count(*)::BIGINT AS lines, arg_max(n.province, n.line_no) AS current_name,
       coalesce(list(n.province ORDER BY n.line_no) FILTER (WHERE n.line_no <> l.last_no), []) AS stale_names
FROM named n JOIN last_line l USING (province_code)
GROUP BY n.province_code HAVING count(*) >= 2
