-- uses: plans/loaded_model
SELECT
    country,
    visa_category,
    count(*) AS arrivals,
    count(stay) AS completed,
    avg(stay) AS mean_days,
    median(stay) AS median_days,
    max(stay)::INT AS max_days
FROM (
    SELECT
        *,
        CASE WHEN departure_date >= arrival_date THEN departure_date - arrival_date END AS stay
    FROM facts
)
GROUP BY ALL
