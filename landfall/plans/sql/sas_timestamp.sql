-- uses: plans/cleaned_arrivals
SELECT
    admnum,
    arrdate,
    arrival_date::TIMESTAMP AS arrival_ts,
    depdate,
    departure_date::TIMESTAMP AS departure_ts
FROM records
