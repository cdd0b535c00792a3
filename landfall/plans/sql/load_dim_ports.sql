-- uses: plans/dimension_ids
SELECT port_id, dim_ports.* FROM dim_ports JOIN port_ids USING (port_code)
