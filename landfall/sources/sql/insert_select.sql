SELECT
    country,
    dt AS reading_date,
    TRY_CAST(average_temperature_uncertainty::VARCHAR AS DECIMAL(16, 3)) AS uncertainty,
    TRY_CAST(average_temperature::VARCHAR AS DECIMAL(16, 3)) AS temperature,
    NULL::VARCHAR AS note
FROM country_temperatures
