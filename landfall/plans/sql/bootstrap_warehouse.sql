-- uses: plans/latest_readings
SELECT *
FROM (
    VALUES
        ('dim_countries', 4, 0),
        ('dim_ports', 5, 0),
        ('dim_airports', 10, 0),
        ('dim_demographics', 11, 0),
        ('dim_time', 7, 0),
        ('fact_immigration', 11, 0),
        ('staging_immigration', 15, 0),
        ('staging_countries', 2, (SELECT count(*) FROM countries)),
        ('staging_ports', 3, (SELECT count(*) FROM ports)),
        ('staging_airports', 12, (SELECT count(*) FROM airports)),
        ('staging_demographics', 12, (SELECT count(*) FROM demographics)),
        ('staging_city_temperatures', 8, (SELECT count(*) FROM latest_cities)),
        ('staging_country_temperatures', 5, (SELECT count(*) FROM latest_countries))
) AS sizes (table_name, column_count, row_count)
