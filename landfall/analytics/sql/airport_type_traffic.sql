-- uses: plans/loaded_model
SELECT year, month, airport_type, count(*) AS arrivals, count(DISTINCT port_code) AS ports
FROM facts LEFT JOIN dim_airports USING (port_code)
WHERE travel_mode = 'Air'
GROUP BY ALL
