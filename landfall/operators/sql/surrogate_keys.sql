SELECT
    ident,
    row_number() OVER (ORDER BY min(delivery), ident) AS airport_id,
    min(delivery) AS batch
FROM (SELECT ident, 1 AS delivery FROM airports UNION ALL SELECT ident, 2 FROM airport_updates)
WHERE ident IS NOT NULL
GROUP BY ident
