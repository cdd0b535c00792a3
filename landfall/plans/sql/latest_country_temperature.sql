-- uses: plans/latest_readings
SELECT * FROM latest_countries
