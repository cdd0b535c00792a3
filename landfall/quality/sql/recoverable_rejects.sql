-- uses: plans/loaded_model
WITH flagged AS (
    SELECT
        is_loadable,
        coalesce(country_code IN (SELECT country_code FROM dim_countries), false) AS loaded,
        coalesce(port_code IN (SELECT port_code FROM ports), false) AS listed,
        arrival_date IS NOT NULL
            AND country_code IN (SELECT country_code FROM countries)
            AND ltrim(trim(upper(port_code), ' '), '0')
                IN (SELECT ltrim(trim(upper(port_code), ' '), '0') FROM ports) AS reparable
    FROM records
)
SELECT
    CASE WHEN reparable THEN concat_ws(
        ',',
        CASE WHEN NOT is_loadable THEN 'refile' END,
        CASE WHEN NOT loaded THEN 'load_shared_name' END,
        CASE WHEN NOT listed THEN 'tidy_port_code' END
    ) ELSE 'none' END AS repairs,
    count(*) AS arrivals
FROM flagged
WHERE NOT (is_loadable AND loaded AND listed)
GROUP BY ALL
