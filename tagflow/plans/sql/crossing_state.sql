-- Every crossing as a tag state at the door, coordinates zero.
SELECT epc_nbr, observation_time AS last_obsv_time, 'ABSENT' AS tag_id, threshold AS zone_name,
       job_name AS floor, to_zone AS facility, 0.0::DOUBLE AS x_coord, 0.0::DOUBLE AS y_coord,
       observation_time AS last_updt_time, 'crossing' AS source
FROM crossing_hist
