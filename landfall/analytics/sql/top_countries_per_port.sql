-- uses: plans/loaded_model
SELECT
    port_code,
    country,
    (row_number() OVER (PARTITION BY port_code ORDER BY count(*) DESC, country))::INT AS position,
    count(*) AS arrivals,
    count(*) / sum(count(*)) OVER (PARTITION BY port_code) AS share
FROM facts
GROUP BY port_code, country
QUALIFY position <= 5
