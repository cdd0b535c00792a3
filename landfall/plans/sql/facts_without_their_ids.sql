-- uses: plans/dimension_ids
SELECT
    country_id, port_id, country_code, port_code,
    age, travel_mode, visa_category, visa_type, gender, birth_year,
    (arrival_date - DATE '1960-01-01')::INT AS arrdate,
    (departure_date - DATE '1960-01-01')::INT AS depdate
FROM facts JOIN country_ids USING (country_code) JOIN port_ids USING (port_code)
