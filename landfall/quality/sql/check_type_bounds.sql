-- uses: plans/cleaned_arrivals
WITH verdicts AS (
    SELECT
        year BETWEEN -32768 AND 32767 AS year,
        month BETWEEN -32768 AND 32767 AS month,
        arrival_day BETWEEN -32768 AND 32767 AS arrival_day,
        age BETWEEN -32768 AND 32767 AS age,
        birth_year BETWEEN -32768 AND 32767 AS birth_year,
        floor(arrdate) BETWEEN -2147483648 AND 2147483647 AS arrdate,
        floor(depdate) BETWEEN -2147483648 AND 2147483647 AS depdate,
        length(country_code) <= 3 AS country_code,
        length(port_code) <= 3 AS port_code,
        length(gender) <= 10 AS gender,
        length(visatype) <= 128 AS visatype,
        length(mode) <= 256 AS mode,
        length(visa_category) <= 256 AS visa_category
    FROM cleaned
)
SELECT column_name, counts[1] AS checked, counts[2] AS observed, observed = 0 AS passed
FROM (
    UNPIVOT (SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*), true))] FROM verdicts)
    ON COLUMNS(*)
    INTO NAME column_name VALUE counts
)
