-- uses: plans/cleaned_arrivals
SELECT
    column_name,
    column_name IN ('year', 'month', 'arrival_day', 'arrdate', 'arrival_date') AS required,
    row_count,
    row_count - filled AS observed,
    NOT required OR observed = 0 AS passed
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM cleaned)
    ON COLUMNS(* EXCLUDE (row_count))
    INTO NAME column_name VALUE filled
)
