SELECT
    city, country, latitude, longitude, dt, average_temperature,
    (dense_rank() OVER (PARTITION BY city, country, latitude, longitude ORDER BY dt DESC))::INT
        AS rank
FROM city_temperatures
WHERE average_temperature IS NOT NULL
