-- uses: plans/cleaned_arrivals
WITH verdicts AS (
    SELECT
        departure_date >= arrival_date AS leaves_after_arriving,
        filed >= arrival_date AS filed_after_arriving,
        last_allowed >= arrival_date AS admitted_beyond_arrival,
        year(arrival_date) - birth_year::BIGINT - age IN (0, 1) AS age_fits_birth_year,
        CASE WHEN matflag <> '' THEN departure_date IS NOT NULL END AS matched_exit_is_dated
    FROM records
)
SELECT check_name, counts[1] AS checked, counts[2] AS observed, observed = 0 AS passed
FROM (
    UNPIVOT (SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM verdicts)
    ON COLUMNS(*)
    INTO NAME check_name VALUE counts
)
