-- uses: plans/dimension_ids
SELECT country_id, dim_countries.* FROM dim_countries JOIN country_ids USING (country_code)
