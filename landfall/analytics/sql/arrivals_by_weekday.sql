-- uses: plans/loaded_model
SELECT dayofweek(arrival_date)::INT AS day_of_week, count(*) AS count
FROM facts
WHERE year = 2016 AND month = 1
GROUP BY ALL
ORDER BY day_of_week
