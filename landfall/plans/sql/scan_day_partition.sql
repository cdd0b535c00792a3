-- uses: plans/cleaned_arrivals
SELECT * FROM cleaned WHERE year = 2016 AND month = 5 AND arrival_day = 1
