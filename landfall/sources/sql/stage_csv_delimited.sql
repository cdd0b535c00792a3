-- uses: sources/checked_feed_lines
SELECT
    f[1] AS city,
    f[2] AS state,
    TRY_CAST(f[3] AS DECIMAL(18, 2)) AS median_age,
    TRY_CAST(f[4] AS INT) AS male_population,
    TRY_CAST(f[5] AS INT) AS female_population,
    TRY_CAST(f[6] AS BIGINT) AS total_population,
    TRY_CAST(f[7] AS INT) AS number_of_veterans,
    TRY_CAST(f[8] AS INT) AS foreign_born,
    TRY_CAST(f[9] AS DECIMAL(18, 2)) AS avg_household_size,
    f[10] AS state_code,
    f[11] AS race,
    TRY_CAST(f[12] AS INT) AS demo_count
FROM demographic_lines
QUALIFY bool_and(good) OVER (PARTITION BY file_name)
