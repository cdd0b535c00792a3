-- uses: plans/dimension_ids
SELECT row_number() OVER (ORDER BY port_id, race) AS demographics_id, port_id, dim_demographics.*
FROM dim_demographics JOIN port_ids USING (port_code)
