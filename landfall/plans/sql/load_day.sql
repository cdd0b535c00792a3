-- uses: plans/loaded_model
WITH runs AS (
    SELECT DATE '2016-05-01' + range::INT AS run_date FROM range(3)
),
so_far AS (
    SELECT * FROM runs JOIN loadable ON arrival_date BETWEEN DATE '2016-05-01' AND run_date
),
loaded_codes AS (
    SELECT run_date, country_code
    FROM so_far JOIN countries USING (country_code)
    QUALIFY row_number() OVER (
        PARTITION BY run_date, country ORDER BY arrival_date, country_code
    ) = 1
),
loaded_ports AS (
    SELECT DISTINCT run_date, port_code FROM so_far JOIN ports USING (port_code)
),
stored AS (
    SELECT run_date, 'staging_immigration' AS table_name
    FROM runs JOIN cleaned ON year = 2016 AND month = 5 AND arrival_day = day(run_date)
    UNION ALL
    SELECT run_date, 'dim_countries' FROM loaded_codes
    UNION ALL
    SELECT run_date, 'dim_ports' FROM loaded_ports
    UNION ALL
    SELECT run_date, 'dim_airports' FROM loaded_ports JOIN dim_airports USING (port_code)
    UNION ALL
    SELECT run_date, 'dim_demographics' FROM loaded_ports JOIN dim_demographics USING (port_code)
    UNION ALL
    SELECT run_date, 'dim_time'
    FROM (SELECT DISTINCT run_date, unnest([arrival_date, departure_date]) AS seen FROM so_far)
    WHERE seen IS NOT NULL
    UNION ALL
    SELECT run_date, 'fact_immigration'
    FROM so_far
    JOIN loaded_codes USING (run_date, country_code)
    JOIN loaded_ports USING (run_date, port_code)
),
listed AS (
    SELECT
        run_date,
        unnest([
            'staging_immigration', 'dim_countries', 'dim_ports', 'dim_airports',
            'dim_demographics', 'dim_time', 'fact_immigration'
        ]) AS table_name
    FROM runs
),
totals AS (
    SELECT run_date, table_name, count(stored.run_date) AS total_rows
    FROM listed LEFT JOIN stored USING (run_date, table_name)
    GROUP BY ALL
)
SELECT
    run_date,
    table_name,
    total_rows - CASE WHEN table_name = 'staging_immigration' THEN 0
        ELSE lag(total_rows, 1, 0) OVER (PARTITION BY table_name ORDER BY run_date)
    END AS added_rows,
    total_rows
FROM totals
