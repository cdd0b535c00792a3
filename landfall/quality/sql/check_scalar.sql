-- uses: plans/cleaned_arrivals
SELECT 'arrivals_present' AS check_name, count(*) AS observed, count(*) <> 0 AS passed FROM cleaned
UNION ALL
SELECT 'run_date_present', count(*), count(*) <> 0 FROM cleaned WHERE arrival_date = '2016-05-01'
UNION ALL
SELECT 'ports_known', count(*), count(*) = 0 FROM cleaned ANTI JOIN ports USING (port_code)
UNION ALL
SELECT 'no_result', NULL, false
