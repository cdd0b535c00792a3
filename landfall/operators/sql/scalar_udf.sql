-- uses: plans/cleaned_arrivals
SELECT admnum, dtaddto, last_allowed AS admitted_until FROM records
