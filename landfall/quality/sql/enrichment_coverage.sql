-- uses: plans/loaded_model
WITH port_traffic AS (
    SELECT *, (SELECT count(*) FROM facts f WHERE f.port_code = p.port_code) AS n FROM dim_ports p
),
reach (enrichment, matched, n) AS (
    SELECT
        'country_temperature',
        average_temperature IS NOT NULL,
        (SELECT count(*) FROM facts f WHERE f.country_code = c.country_code)
    FROM dim_countries c
    UNION ALL
    SELECT 'port_temperature', average_temperature IS NOT NULL, n FROM port_traffic
    UNION ALL
    SELECT 'airport', port_code IN (SELECT port_code FROM dim_airports), n FROM port_traffic
    UNION ALL
    SELECT 'demographics', port_code IN (SELECT port_code FROM dim_demographics), n
    FROM port_traffic
),
names AS (
    SELECT unnest(['country_temperature', 'port_temperature', 'airport', 'demographics'])
        AS enrichment
)
SELECT
    enrichment,
    count(n) AS members,
    count(*) FILTER (matched) AS matched_members,
    coalesce(sum(n) FILTER (matched), 0)::BIGINT AS matched_facts,
    matched_facts / nullif(sum(n), 0) AS fact_share
FROM names LEFT JOIN reach USING (enrichment)
GROUP BY enrichment
