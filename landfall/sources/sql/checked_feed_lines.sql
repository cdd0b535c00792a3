-- The record lines of the three feeds, each with its fields `f` and whether it is `good`.
split AS (
    SELECT
        file_name,
        line_no,
        regexp_full_match(line_text, field || repeat(mark || field, 11)) AS well_formed,
        [
            CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"')
                ELSE nullif(raw, '') END
            FOR raw IN regexp_extract_all(mark || line_text, mark || field, 1)
        ] AS f
    FROM (
        SELECT
            *,
            CASE WHEN file_name LIKE 'airports/%' THEN ',' ELSE ';' END AS mark,
            '("(?:[^"]|"")*"|[^"' || mark || ']*)' AS field
        FROM feed_lines
    )
    WHERE file_name LIKE '%.csv' AND line_no <> 1
),
airport_lines AS (
    SELECT
        *,
        well_formed AND (
            f[4] IS NULL
            OR regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INT) IS NOT NULL
        ) AS good
    FROM split
    WHERE file_name LIKE 'airports/%'
),
demographic_lines AS (
    SELECT
        *,
        well_formed
        AND list_bool_and([
            n IS NULL OR regexp_full_match(n, '[+-]?[0-9]+') AND TRY_CAST(n AS INT) IS NOT NULL
            FOR n IN [f[4], f[5], f[7], f[8], f[12]]
        ])
        AND (
            f[6] IS NULL
            OR regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL
        )
        AND list_bool_and([
            n IS NULL
            OR regexp_full_match(n, '[+-]?[0-9]+(\.[0-9]+)?')
                AND TRY_CAST(n AS DECIMAL(18, 2)) IS NOT NULL
            FOR n IN [f[3], f[9]]
        ]) AS good
    FROM split
    WHERE file_name LIKE 'demographics/%'
),
json_lines AS (
    SELECT
        *,
        coalesce(json_type(f) = 'OBJECT', false) AND (
            (f ->> 'elevation_ft') IS NULL
            OR json_type(f, 'elevation_ft') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(f ->> 'elevation_ft' AS INT) IS NOT NULL
        ) AS good
    FROM (
        SELECT file_name, line_no, TRY_CAST(line_text AS JSON) AS f
        FROM feed_lines
        WHERE file_name LIKE 'airports/%.json'
    )
)
