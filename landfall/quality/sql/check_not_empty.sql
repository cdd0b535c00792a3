-- uses: plans/cleaned_arrivals
SELECT run_date, count(arrival_day) AS observed, observed > 0 AS passed
FROM (SELECT DATE '2016-01-01' + range::INT AS run_date FROM range(366))
LEFT JOIN cleaned ON year = 2016 AND month = month(run_date) AND arrival_day = day(run_date)
GROUP BY run_date
