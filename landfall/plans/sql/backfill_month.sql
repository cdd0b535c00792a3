-- uses: plans/loaded_model
WITH january AS (
    SELECT * FROM loadable WHERE year = 2016 AND month = 1
),
loaded_codes AS (
    SELECT country_code, arrival_date AS first_seen
    FROM january JOIN countries USING (country_code)
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY arrival_date, country_code) = 1
),
loaded_ports AS (
    SELECT port_code, min(arrival_date) AS first_seen
    FROM january JOIN ports USING (port_code)
    GROUP BY ALL
),
loaded_days AS (
    SELECT seen, min(arrival_date) AS first_seen
    FROM (SELECT arrival_date, unnest([arrival_date, departure_date]) AS seen FROM january)
    WHERE seen IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT
        run_date,
        (
            SELECT count(*) FROM cleaned
            WHERE year = 2016 AND month = 1 AND arrival_day = day(run_date)
        ) AS staged,
        (
            SELECT count(*)
            FROM january JOIN loaded_codes USING (country_code) JOIN loaded_ports USING (port_code)
            WHERE arrival_date = run_date
        ) AS facts
    FROM (SELECT DATE '2016-01-01' + range::INT AS run_date FROM range(31))
)
SELECT
    *,
    staged - facts AS rejected,
    (SELECT count(*) FROM loaded_codes WHERE first_seen = run_date) AS new_countries,
    (SELECT count(*) FROM loaded_ports WHERE first_seen = run_date) AS new_ports,
    (
        SELECT count(*) FROM loaded_ports JOIN dim_airports USING (port_code)
        WHERE first_seen = run_date
    ) AS new_airports,
    (
        SELECT count(*) FROM loaded_ports JOIN dim_demographics USING (port_code)
        WHERE first_seen = run_date
    ) AS new_demographics,
    (SELECT count(*) FROM loaded_days WHERE first_seen = run_date) AS new_days,
    staged > 0 AS passed
FROM days
