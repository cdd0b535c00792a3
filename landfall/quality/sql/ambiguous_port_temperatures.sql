-- uses: plans/latest_readings
SELECT
    port_code,
    ports.city AS port_city,
    count(DISTINCT [t.city, latitude, longitude]) AS stations,
    min(average_temperature) AS lowest,
    max(average_temperature) AS highest
FROM ports JOIN latest_cities t ON upper(t.city) = upper(ports.city)
WHERE NOT isnan(average_temperature)
GROUP BY port_code, ports.city
HAVING lowest < highest
