-- uses: plans/cleaned_arrivals
SELECT
    year(arrival_date)::INT AS year,
    month(arrival_date)::INT AS month,
    count(*) AS arrivals,
    count(delay) AS timed,
    count(*) FILTER (delay <= 1) AS within_1,
    count(*) FILTER (delay <= 7) AS within_7,
    count(*) FILTER (delay <= 30) AS within_30,
    max(delay)::INT AS max_delay
FROM (SELECT arrival_date, filed - arrival_date AS delay FROM records)
WHERE arrival_date IS NOT NULL
GROUP BY ALL
