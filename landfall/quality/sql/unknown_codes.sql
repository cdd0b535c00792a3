-- uses: plans/cleaned_arrivals
WITH listed (kind, code) AS (
    SELECT 'country', country_code FROM countries UNION ALL SELECT 'port', port_code FROM ports
),
used (kind, code, arrival_date) AS (
    SELECT 'country', country_code, arrival_date FROM cleaned
    UNION ALL
    SELECT 'port', port_code, arrival_date FROM cleaned
)
SELECT
    *,
    (
        SELECT min(l.code) FROM listed l
        WHERE l.kind = u.kind
            AND ltrim(trim(upper(l.code), ' '), '0') = ltrim(trim(upper(u.code), ' '), '0')
    ) AS suggestion
FROM (
    SELECT
        kind, code, count(*) AS arrivals,
        min(arrival_date) AS first_date, max(arrival_date) AS last_date
    FROM used ANTI JOIN listed USING (kind, code)
    GROUP BY ALL
) u
