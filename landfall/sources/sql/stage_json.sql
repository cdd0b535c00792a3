-- uses: sources/checked_feed_lines
SELECT
    f ->> 'ident' AS ident,
    f ->> 'type' AS type,
    f ->> 'name' AS name,
    TRY_CAST(f ->> 'elevation_ft' AS INT) AS elevation_ft,
    f ->> 'continent' AS continent,
    f ->> 'iso_country' AS iso_country,
    f ->> 'iso_region' AS iso_region,
    f ->> 'municipality' AS municipality,
    f ->> 'gps_code' AS gps_code,
    f ->> 'iata_code' AS iata_code,
    f ->> 'local_code' AS local_code,
    f ->> 'coordinates' AS coordinates
FROM json_lines
QUALIFY bool_and(good) OVER (PARTITION BY file_name)
