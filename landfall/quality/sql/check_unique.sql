WITH keys (check_name, copies) AS (
    SELECT 'countries(country_code)', count(*) FROM countries GROUP BY country_code
    UNION ALL
    SELECT 'countries(country)', count(*) FROM countries GROUP BY country
    UNION ALL
    SELECT 'ports(port_code)', count(*) FROM ports GROUP BY port_code
    UNION ALL
    SELECT 'airports(ident)', count(ident) FROM airports GROUP BY ident
    UNION ALL
    SELECT 'demographics(city,state_code,race)', count(city || state_code || race)
    FROM demographics GROUP BY city, state_code, race
    UNION ALL
    SELECT 'raw_arrivals(admnum)', count(admnum) FROM raw_arrivals GROUP BY admnum
    UNION ALL
    SELECT 'city_temperatures(city,country,dt)', count(city || country)
    FROM city_temperatures GROUP BY city, country, dt
    UNION ALL
    SELECT 'country_temperatures(country,dt)', count(country)
    FROM country_temperatures GROUP BY country, dt
),
names AS (
    SELECT unnest([
        'countries(country_code)', 'countries(country)', 'ports(port_code)', 'airports(ident)',
        'demographics(city,state_code,race)', 'raw_arrivals(admnum)',
        'city_temperatures(city,country,dt)', 'country_temperatures(country,dt)'
    ]) AS check_name
)
SELECT
    check_name,
    count(*) FILTER (copies > 1) AS observed,
    coalesce(sum(copies - 1) FILTER (copies > 1), 0)::BIGINT AS surplus_rows,
    observed = 0 AS passed
FROM names LEFT JOIN keys USING (check_name)
GROUP BY check_name
