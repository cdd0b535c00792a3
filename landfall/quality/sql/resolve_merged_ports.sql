WITH RECURSIVE pointers AS (
    SELECT port_code, CASE WHEN starts_with(city, 'Merged into ') THEN city[13:] END AS successor
    FROM ports
),
-- Walking back from the surviving ports never enters a loop.
chains AS (
    SELECT port_code, port_code AS final_code, 0 AS hops FROM pointers WHERE successor IS NULL
    UNION ALL
    SELECT pointers.port_code, final_code, hops + 1
    FROM chains JOIN pointers ON successor = chains.port_code
),
traffic AS (
    SELECT port_code, count(i94port) AS arrivals
    FROM ports LEFT JOIN raw_arrivals ON i94port = port_code
    GROUP BY ALL
)
SELECT
    port_code, final_code, hops, arrivals,
    CASE WHEN final_code IS NOT NULL THEN sum(arrivals) OVER (PARTITION BY final_code) END::BIGINT
        AS combined_arrivals
FROM traffic LEFT JOIN chains USING (port_code)
