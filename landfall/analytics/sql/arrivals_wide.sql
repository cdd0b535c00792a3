-- uses: plans/loaded_model
SELECT
    arrival_date, departure_date, country, country_temperature,
    port_code, port_city, port_state, port_temperature, airport_type, airport_name,
    (SELECT max(total_population) FROM dim_demographics d WHERE d.port_code = facts.port_code)
        AS city_population,
    age, gender, travel_mode, visa_category, visa_type
FROM facts LEFT JOIN dim_airports USING (port_code)
