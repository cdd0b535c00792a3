-- uses: plans/loaded_model
SELECT *, arrivals / sum(arrivals) OVER (PARTITION BY visa_category) AS share
FROM (
    SELECT
        visa_category,
        gender,
        CASE WHEN age BETWEEN 0 AND 119 THEN age // 10 * 10 END AS age_band,
        count(*) AS arrivals
    FROM facts
    GROUP BY ALL
)
