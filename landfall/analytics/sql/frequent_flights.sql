SELECT airline, ltrim(fltno, '0') AS flight_number, count(*) AS arrivals
FROM raw_arrivals
WHERE airline IS NOT NULL AND fltno IS NOT NULL
GROUP BY airline, flight_number
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
