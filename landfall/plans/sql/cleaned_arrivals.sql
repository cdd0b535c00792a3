-- Every raw arrival with its cleaned columns beside the raw ones.
typed AS (
    SELECT
        *,
        TRY_CAST(trunc(i94yr) AS INT) AS year,
        TRY_CAST(trunc(i94mon) AS INT) AS month,
        TRY_CAST(trunc(i94bir) AS INT) AS age,
        TRY_CAST(trunc(biryear) AS INT) AS birth_year,
        TRY_CAST(trunc(i94cit) AS INT)::VARCHAR AS country_code,
        i94port AS port_code,
        CASE i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land'
            ELSE 'Not Reported' END AS mode,
        CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student'
            ELSE 'Not Reported' END AS visa_category,
        -- The bounds are the day numbers of 0001-01-01 and 9999-12-31.
        CASE WHEN floor(arrdate) BETWEEN -715509 AND 2936549
            THEN DATE '1960-01-01' + floor(arrdate)::INT END AS arrival_date,
        CASE WHEN floor(depdate) BETWEEN -715509 AND 2936549
            THEN DATE '1960-01-01' + floor(depdate)::INT END AS departure_date,
        CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') AND dtadfile NOT LIKE '0000%'
            THEN try_strptime(dtadfile, '%Y%m%d')::DATE END AS filed,
        CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') AND dtaddto NOT LIKE '%0000'
            THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS last_allowed
    FROM raw_arrivals
),
records AS (
    SELECT
        *,
        day(arrival_date)::INT AS arrival_day,
        coalesce(year(arrival_date) = year AND month(arrival_date) = month, false) AS is_loadable
    FROM typed
),
cleaned AS (
    SELECT
        year, month, arrival_day, age, country_code, port_code, mode, visa_category, visatype,
        gender, birth_year, arrdate, arrival_date, depdate, departure_date
    FROM records
),
loadable AS (
    SELECT * FROM records WHERE is_loadable
)
