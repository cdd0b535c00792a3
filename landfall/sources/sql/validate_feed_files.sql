-- uses: sources/checked_feed_lines
SELECT
    file_name,
    count(good) AS records,
    count(*) FILTER (NOT good) AS bad_lines,
    min(line_no) FILTER (NOT good) AS first_bad_line,
    bad_lines = 0 AS accepted
FROM (
    SELECT file_name, line_no, good FROM airport_lines
    UNION ALL
    SELECT file_name, line_no, good FROM demographic_lines
    UNION ALL
    SELECT file_name, line_no, good FROM json_lines
    UNION ALL
    SELECT file_name, line_no, NULL
    FROM feed_lines
    WHERE line_no = 1 AND (file_name LIKE 'airports/%.csv' OR file_name LIKE 'demographics/%.csv')
)
GROUP BY file_name
