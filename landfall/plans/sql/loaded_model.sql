-- uses: plans/latest_readings
-- The model after loading all days, with codes in place of ids.
dim_countries AS (
    SELECT
        country_code,
        country,
        (
            SELECT TRY_CAST(min(t.average_temperature)::VARCHAR AS DECIMAL(16, 3))
            FROM latest_countries t
            WHERE upper(t.country) = upper(c.country) AND NOT isnan(t.average_temperature)
        ) AS average_temperature
    FROM (
        SELECT country_code, country
        FROM countries JOIN loadable USING (country_code)
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY arrival_date, country_code) = 1
    ) c
),
dim_ports AS (
    SELECT
        port_code,
        city AS port_city,
        state AS port_state,
        (
            SELECT TRY_CAST(min(t.average_temperature)::VARCHAR AS DECIMAL(16, 3))
            FROM latest_cities t
            WHERE upper(t.city) = upper(p.city) AND NOT isnan(t.average_temperature)
        ) AS average_temperature
    FROM ports p
    WHERE port_code IN (SELECT port_code FROM loadable)
),
dim_airports AS (
    SELECT
        port_code, type AS airport_type, name AS airport_name, elevation_ft, municipality,
        gps_code, iata_code, local_code, coordinates
    FROM dim_ports JOIN airports ON ident = port_code
    QUALIFY row_number() OVER (
        PARTITION BY port_code
        ORDER BY type, name, elevation_ft, municipality, gps_code, iata_code, local_code,
            coordinates
    ) = 1
),
dim_demographics AS (
    SELECT
        port_code, median_age, male_population, female_population, total_population,
        number_of_veterans, foreign_born, avg_household_size, race, demo_count
    FROM dim_ports
    JOIN demographics ON upper(city) = upper(port_city) AND upper(state_code) = upper(port_state)
    QUALIFY row_number() OVER (
        PARTITION BY port_code, race
        ORDER BY median_age, male_population, female_population, total_population,
            number_of_veterans, foreign_born, avg_household_size, demo_count
    ) = 1
),
dim_time AS (
    SELECT arrival_date AS calendar_date FROM loadable
    UNION
    SELECT departure_date FROM loadable WHERE departure_date IS NOT NULL
),
facts AS (
    SELECT
        country_code, country, c.average_temperature AS country_temperature,
        port_code, port_city, port_state, p.average_temperature AS port_temperature,
        age, mode AS travel_mode, visa_category, visatype AS visa_type, gender, birth_year,
        year, month, arrival_date, departure_date
    FROM loadable
    JOIN dim_countries c USING (country_code)
    JOIN dim_ports p USING (port_code)
)
