-- uses: plans/cleaned_arrivals
SELECT port_code, period, count(*) AS arrivals, count(DISTINCT admnum) AS admissions
FROM (
    SELECT port_code, admnum, unnest([strftime(arrival_date, '%Y-%m'), 'all']) AS period
    FROM records
    WHERE admnum IS NOT NULL AND port_code IS NOT NULL AND arrival_date IS NOT NULL
)
GROUP BY ALL
