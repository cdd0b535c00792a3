-- uses: plans/loaded_model
SELECT country, count(*) AS count
FROM facts
WHERE year = 2016 AND month = 1
GROUP BY ALL
ORDER BY count DESC, country
LIMIT 10
