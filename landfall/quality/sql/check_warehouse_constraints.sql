-- uses: plans/loaded_model
WITH sizes (table_name, row_count, too_long) AS (
    SELECT 'dim_countries', count(*), count(*) FILTER (
        length(country_code) > 3 OR length(country) > 256
    ) FROM dim_countries
    UNION ALL
    SELECT 'dim_ports', count(*), count(*) FILTER (
        length(port_code) > 3 OR length(port_city) > 256 OR length(port_state) > 50
    ) FROM dim_ports
    UNION ALL
    SELECT 'dim_airports', count(*), count(*) FILTER (
        greatest(
            length(airport_type), length(airport_name), length(municipality), length(gps_code),
            length(iata_code), length(local_code), length(coordinates)
        ) > 256
    ) FROM dim_airports
    UNION ALL
    SELECT 'dim_demographics', count(*), count(*) FILTER (length(race) > 100) FROM dim_demographics
    UNION ALL
    SELECT 'dim_time', count(*), 0 FROM dim_time
    UNION ALL
    SELECT 'fact_immigration', count(*), count(*) FILTER (
        length(gender) > 10 OR length(visa_type) > 100
    ) FROM facts
)
SELECT
    table_name, row_count, 0::BIGINT AS repeated, 0::BIGINT AS orphaned, 0::BIGINT AS missing,
    too_long, too_long = 0 AS passed
FROM sizes
