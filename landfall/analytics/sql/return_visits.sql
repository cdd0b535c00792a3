-- uses: plans/cleaned_arrivals
WITH entries AS (
    SELECT * FROM records WHERE admnum IS NOT NULL AND arrival_date IS NOT NULL
),
gaps AS (
    SELECT
        *,
        arrival_date - lag(arrival_date) OVER (PARTITION BY admnum ORDER BY arrival_date) AS gap
    FROM (SELECT DISTINCT admnum, arrival_date FROM entries)
),
used AS (
    SELECT admnum, count(DISTINCT port_code) AS ports FROM entries GROUP BY ALL
)
SELECT
    admnum,
    count(*) AS visits,
    min(arrival_date) AS first_date,
    max(arrival_date) AS last_date,
    min(gap)::INT AS shortest_gap,
    used.ports
FROM gaps JOIN used USING (admnum)
GROUP BY ALL
HAVING count(*) > 1
