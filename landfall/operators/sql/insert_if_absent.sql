SELECT *
FROM (SELECT *, 1 AS batch FROM airports UNION ALL SELECT *, 2 FROM airport_updates)
QUALIFY row_number() OVER (
    PARTITION BY ident
    ORDER BY batch, type, name, elevation_ft, continent, iso_country, iso_region, municipality,
        gps_code, iata_code, local_code, coordinates
) = 1
