-- uses: plans/cleaned_arrivals
SELECT
    visatype,
    count(*) AS admissions,
    count(*) FILTER (departure_date > last_allowed) AS left_late,
    count(*) FILTER (departure_date IS NULL) AS no_departure,
    left_late / nullif(count(departure_date), 0) AS late_rate
FROM records
WHERE last_allowed IS NOT NULL
GROUP BY visatype
