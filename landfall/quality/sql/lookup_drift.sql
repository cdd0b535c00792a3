WITH winners AS (
    SELECT *
    FROM (SELECT *, 'old' AS side FROM airports UNION ALL SELECT *, 'new' FROM airport_updates)
    WHERE ident IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, ident
        ORDER BY type, name, elevation_ft, continent, iso_country, iso_region, municipality,
            gps_code, iata_code, local_code, coordinates
    ) = 1
),
compared AS (
    SELECT
        n.ident,
        o.ident IS NULL AS is_new,
        concat_ws(
            ',',
            CASE WHEN n.type IS DISTINCT FROM o.type THEN 'type' END,
            CASE WHEN n.name IS DISTINCT FROM o.name THEN 'name' END,
            CASE WHEN n.elevation_ft IS DISTINCT FROM o.elevation_ft THEN 'elevation_ft' END,
            CASE WHEN n.continent IS DISTINCT FROM o.continent THEN 'continent' END,
            CASE WHEN n.iso_country IS DISTINCT FROM o.iso_country THEN 'iso_country' END,
            CASE WHEN n.iso_region IS DISTINCT FROM o.iso_region THEN 'iso_region' END,
            CASE WHEN n.municipality IS DISTINCT FROM o.municipality THEN 'municipality' END,
            CASE WHEN n.gps_code IS DISTINCT FROM o.gps_code THEN 'gps_code' END,
            CASE WHEN n.iata_code IS DISTINCT FROM o.iata_code THEN 'iata_code' END,
            CASE WHEN n.local_code IS DISTINCT FROM o.local_code THEN 'local_code' END,
            CASE WHEN n.coordinates IS DISTINCT FROM o.coordinates THEN 'coordinates' END
        ) AS changes
    FROM winners n
    LEFT JOIN winners o ON o.ident = n.ident AND o.side = 'old'
    WHERE n.side = 'new'
)
SELECT
    ident,
    CASE WHEN is_new THEN 'new' WHEN changes = '' THEN 'unchanged' ELSE 'changed' END AS status,
    CASE WHEN status = 'changed' THEN changes END AS changed_columns
FROM compared
