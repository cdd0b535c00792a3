-- uses: plans/loaded_model
WITH stays AS (
    SELECT arrival_date, departure_date, count(*) AS visitors
    FROM facts
    WHERE departure_date IS NULL OR departure_date >= arrival_date
    GROUP BY ALL
)
SELECT
    calendar_date,
    coalesce(sum(visitors) FILTER (arrival_date = calendar_date), 0)::BIGINT AS arrived,
    coalesce(sum(visitors) FILTER (departure_date = calendar_date), 0)::BIGINT AS departed,
    coalesce(sum(visitors) FILTER (departure_date IS NULL OR departure_date > calendar_date), 0)
        ::BIGINT AS present
FROM (SELECT DATE '2016-01-01' + range::INT AS calendar_date FROM range(366))
LEFT JOIN stays ON arrival_date <= calendar_date
GROUP BY ALL
