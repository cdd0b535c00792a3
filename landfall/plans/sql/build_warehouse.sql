-- uses: plans/loaded_model
WITH january AS (
    SELECT * FROM facts WHERE year = 2016 AND month = 1
)
SELECT 'dim_countries' AS table_name, count(*) AS row_count, NULL::BIGINT AS arrivals
FROM dim_countries
UNION ALL
SELECT 'dim_ports', count(*), NULL FROM dim_ports
UNION ALL
SELECT 'dim_airports', count(*), NULL FROM dim_airports
UNION ALL
SELECT 'dim_demographics', count(*), NULL FROM dim_demographics
UNION ALL
SELECT 'dim_time', count(*), NULL FROM dim_time
UNION ALL
SELECT 'fact_immigration', count(*), count(*) FROM facts
UNION ALL
SELECT 'rejected_arrivals', n, n
FROM (SELECT count(*) - (SELECT count(*) FROM facts) AS n FROM raw_arrivals)
UNION ALL
SELECT 'top_countries', count(*), coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(*) AS n FROM january GROUP BY country ORDER BY n DESC LIMIT 10)
UNION ALL
SELECT 'top_ports', count(*), coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(*) AS n FROM january GROUP BY port_city, port_state ORDER BY n DESC LIMIT 10)
UNION ALL
SELECT 'arrivals_by_weekday', count(DISTINCT dayofweek(arrival_date)), count(*) FROM january
