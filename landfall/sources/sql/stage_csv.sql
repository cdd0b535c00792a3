-- uses: sources/checked_feed_lines
SELECT
    f[1] AS ident, f[2] AS type, f[3] AS name, TRY_CAST(f[4] AS INT) AS elevation_ft,
    f[5] AS continent, f[6] AS iso_country, f[7] AS iso_region, f[8] AS municipality,
    f[9] AS gps_code, f[10] AS iata_code, f[11] AS local_code, f[12] AS coordinates
FROM airport_lines
QUALIFY bool_and(good) OVER (PARTITION BY file_name)
