-- uses: plans/loaded_model
SELECT
    (calendar_date - DATE '1960-01-01')::INT AS sas_timestamp,
    year(calendar_date)::INT AS year,
    month(calendar_date)::INT AS month,
    day(calendar_date)::INT AS day,
    week(calendar_date)::INT AS week,
    dayofweek(calendar_date)::INT AS day_of_week,
    quarter(calendar_date)::INT AS quarter
FROM dim_time
