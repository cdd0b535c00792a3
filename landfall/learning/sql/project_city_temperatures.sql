SELECT
    city, country, latitude, longitude,
    month(dt)::INT AS month,
    count(*) AS readings,
    regr_slope(average_temperature, year(dt) - 2016) AS slope,
    regr_intercept(average_temperature, year(dt) - 2016) AS projected
FROM city_temperatures
WHERE isfinite(average_temperature)
GROUP BY ALL
HAVING count(DISTINCT year(dt)) >= 3
