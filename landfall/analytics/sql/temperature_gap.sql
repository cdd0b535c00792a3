-- uses: plans/loaded_model
SELECT
    year,
    quarter(arrival_date)::INT AS quarter,
    visa_category,
    (floor((port_temperature - country_temperature) / 5) * 5)::BIGINT AS gap_band,
    count(*) AS arrivals
FROM facts
GROUP BY ALL
