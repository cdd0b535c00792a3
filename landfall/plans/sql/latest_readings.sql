-- uses: plans/cleaned_arrivals
latest_cities AS (
    SELECT *, (dense_rank() OVER (PARTITION BY city ORDER BY dt DESC))::INT AS rank
    FROM city_temperatures
    WHERE country = 'United States' AND average_temperature IS NOT NULL
    QUALIFY rank = 1
),
latest_countries AS (
    SELECT *, (dense_rank() OVER (PARTITION BY country ORDER BY dt DESC))::INT AS rank
    FROM country_temperatures
    WHERE average_temperature IS NOT NULL
    QUALIFY rank = 1
)
