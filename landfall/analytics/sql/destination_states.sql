SELECT
    coalesce(state_code, 'other') AS state_code,
    coalesce(state_name, 'other') AS state_name,
    count(*) AS arrivals,
    count(*) FILTER (ports.state = address_states.state_code) AS entered_in_state
FROM raw_arrivals
LEFT JOIN address_states ON state_code = i94addr
LEFT JOIN ports ON port_code = i94port
GROUP BY ALL
