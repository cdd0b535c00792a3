-- uses: plans/cleaned_arrivals
SELECT
    port_code,
    visa_category,
    len(lengths) AS stays,
    lengths[(stays * 50 + 99) // 100] AS p50,
    lengths[(stays * 90 + 99) // 100] AS p90,
    lengths[(stays * 99 + 99) // 100] AS p99
FROM (
    SELECT
        port_code, visa_category, list_sort(list((departure_date - arrival_date)::INT)) AS lengths
    FROM cleaned
    WHERE departure_date >= arrival_date
    GROUP BY ALL
)
