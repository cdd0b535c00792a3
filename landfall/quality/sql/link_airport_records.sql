WITH RECURSIVE entries AS (
    SELECT ident, gps_code
    FROM (SELECT * FROM airports UNION ALL SELECT * FROM airport_updates)
    WHERE ident <> ''
),
ties (code, neighbour) AS (
    SELECT ident, gps_code FROM entries WHERE gps_code <> ''
    UNION
    SELECT gps_code, ident FROM entries WHERE gps_code <> ''
),
reached (ident, code) AS (
    SELECT ident, ident FROM entries
    UNION
    SELECT ident, neighbour FROM reached JOIN ties USING (code)
)
SELECT ident, min(code) AS airport_key, count(*) AS group_size
FROM reached
WHERE code IN (SELECT ident FROM entries)
GROUP BY ident
