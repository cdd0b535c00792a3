-- uses: plans/loaded_model
SELECT
    country_code,
    country,
    count(arrival_date) AS arrivals,
    min(arrival_date) AS first_date,
    country_code IN (SELECT country_code FROM dim_countries) AS loaded
FROM (SELECT * FROM countries QUALIFY count(*) OVER (PARTITION BY country) > 1)
LEFT JOIN loadable USING (country_code)
GROUP BY country_code, country
