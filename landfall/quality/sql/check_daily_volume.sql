-- uses: plans/cleaned_arrivals
WITH days AS (
    SELECT run_date, count(arrival_date) AS arrivals
    FROM (SELECT DATE '2016-01-01' + range::INT AS run_date FROM range(366))
    LEFT JOIN cleaned ON arrival_date = run_date
    GROUP BY ALL
)
SELECT
    this.run_date,
    this.arrivals,
    median(earlier.arrivals) AS usual,
    coalesce(this.arrivals >= usual / 2, true) AS passed
FROM days this
LEFT JOIN days earlier ON this.run_date - earlier.run_date IN (7, 14, 21, 28)
GROUP BY this.run_date, this.arrivals
