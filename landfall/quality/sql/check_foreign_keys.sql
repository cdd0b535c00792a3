WITH codes (check_name, code, listed) AS (
    SELECT 'raw_arrivals.i94cit', code, code IN (SELECT country_code FROM countries)
    FROM (SELECT TRY_CAST(trunc(i94cit) AS INT)::VARCHAR AS code FROM raw_arrivals)
    UNION ALL
    SELECT 'raw_arrivals.i94res', code, code IN (SELECT country_code FROM countries)
    FROM (SELECT TRY_CAST(trunc(i94res) AS INT)::VARCHAR AS code FROM raw_arrivals)
    UNION ALL
    SELECT 'raw_arrivals.i94port', i94port, i94port IN (SELECT port_code FROM ports)
    FROM raw_arrivals
    UNION ALL
    SELECT 'raw_arrivals.i94addr', i94addr, i94addr IN (SELECT state_code FROM address_states)
    FROM raw_arrivals
    UNION ALL
    SELECT 'ports.state', state, state IN (SELECT state_code FROM address_states) FROM ports
    UNION ALL
    SELECT
        'demographics.state_code', state_code, state_code IN (SELECT state_code FROM address_states)
    FROM demographics
),
names AS (
    SELECT unnest([
        'raw_arrivals.i94cit', 'raw_arrivals.i94res', 'raw_arrivals.i94port',
        'raw_arrivals.i94addr', 'ports.state', 'demographics.state_code'
    ]) AS check_name
)
SELECT
    check_name,
    count(code) AS checked,
    count(code) FILTER (NOT listed) AS observed,
    count(DISTINCT code) FILTER (NOT listed) AS orphan_values,
    observed = 0 AS passed
FROM names LEFT JOIN codes USING (check_name)
GROUP BY check_name
