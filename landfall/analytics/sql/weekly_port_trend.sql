-- uses: plans/loaded_model
WITH weeks AS (
    SELECT port_code, date_trunc('week', arrival_date)::DATE AS week_start, count(*) AS arrivals
    FROM facts
    GROUP BY ALL
)
SELECT
    this.port_code,
    this.week_start,
    week(this.week_start)::INT AS week,
    this.arrivals,
    coalesce(earlier.arrivals, 0) AS previous_arrivals,
    (this.arrivals - earlier.arrivals) / earlier.arrivals AS growth
FROM weeks this
LEFT JOIN weeks earlier
    ON earlier.port_code = this.port_code AND earlier.week_start = this.week_start - 7
