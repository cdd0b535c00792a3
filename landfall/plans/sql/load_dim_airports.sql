-- uses: plans/dimension_ids
SELECT row_number() OVER (ORDER BY port_id) AS airport_id, port_id, dim_airports.*
FROM dim_airports JOIN port_ids USING (port_code)
