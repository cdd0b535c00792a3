-- uses: plans/loaded_model
WITH totals AS (
    SELECT year, month, visa_category, travel_mode, count(*) AS arrivals
    FROM facts
    GROUP BY year, month, CUBE (visa_category, travel_mode)
)
SELECT
    year,
    month,
    coalesce(visa_category, 'All') AS visa_category,
    coalesce(travel_mode, 'All') AS travel_mode,
    arrivals,
    arrivals / max(arrivals) OVER (PARTITION BY year, month) AS share
FROM totals
