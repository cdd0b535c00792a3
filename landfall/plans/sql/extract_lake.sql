-- uses: plans/latest_readings
SELECT
    'immigration_data' AS dataset,
    count(*) AS row_count,
    count(DISTINCT [year, month, arrival_day]) AS key_count,
    min(arrival_date) AS first_date,
    max(arrival_date) AS last_date
FROM cleaned
UNION ALL
SELECT 'country_temperature_data', count(*), count(DISTINCT [country]), min(dt), max(dt)
FROM latest_countries
UNION ALL
SELECT 'us_city_temperature_data', count(*), count(DISTINCT [city]), min(dt), max(dt)
FROM latest_cities
