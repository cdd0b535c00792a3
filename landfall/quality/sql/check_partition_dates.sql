-- uses: plans/cleaned_arrivals
SELECT
    year,
    month,
    arrival_day,
    count(*) AS row_count,
    count(*) FILTER (arrival_date IS NULL) AS undated,
    count(arrival_date) FILTER (NOT is_loadable) AS misfiled,
    bool_and(is_loadable) AS passed
FROM records
GROUP BY ALL
