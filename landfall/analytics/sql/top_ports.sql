-- uses: plans/loaded_model
SELECT port_city, port_state, count(*) AS count
FROM facts
WHERE year = 2016 AND month = 1
GROUP BY ALL
ORDER BY count DESC, port_city, port_state
LIMIT 10
