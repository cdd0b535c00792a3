-- uses: plans/loaded_model
WITH figures AS (
    SELECT
        port_city, port_state,
        max(total_population) AS population, max(foreign_born) AS foreign_born
    FROM dim_ports JOIN dim_demographics USING (port_code)
    GROUP BY ALL
)
SELECT
    port_city, port_state, count(*) AS arrivals, population, foreign_born,
    1000 * count(*) / population AS per_thousand
FROM facts JOIN figures USING (port_city, port_state)
WHERE population > 0
GROUP BY port_city, port_state, population, foreign_born
