-- uses: plans/loaded_model
SELECT *
FROM (
    SELECT
        cleaned.*,
        CASE
            WHEN arrival_date IS NULL THEN 'no_date'
            WHEN year IS DISTINCT FROM year(arrival_date)
                OR month IS DISTINCT FROM month(arrival_date) THEN 'wrong_partition'
            WHEN countries.country_code IS NULL THEN 'unknown_country'
            WHEN dim_countries.country_code IS NULL THEN 'country_name_taken'
            WHEN ports.port_code IS NULL THEN 'unknown_port'
        END AS reason
    FROM cleaned
    LEFT JOIN countries USING (country_code)
    LEFT JOIN dim_countries USING (country_code)
    LEFT JOIN ports USING (port_code)
)
WHERE reason IS NOT NULL
