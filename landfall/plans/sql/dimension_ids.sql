-- uses: plans/loaded_model
-- Ids follow the day on which a member was first seen, and then its key.
country_ids AS (
    SELECT country_code, row_number() OVER (ORDER BY min(arrival_date), country) AS country_id
    FROM dim_countries JOIN loadable USING (country_code)
    GROUP BY country_code, country
),
port_ids AS (
    SELECT port_code, row_number() OVER (ORDER BY min(arrival_date), port_code) AS port_id
    FROM dim_ports JOIN loadable USING (port_code)
    GROUP BY port_code
)
