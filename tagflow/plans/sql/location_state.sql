-- Every location event as a tag state at its destination.
SELECT epc_nbr, obsv_time AS last_obsv_time, tag_id, to_zone AS zone_name, to_floor AS floor,
       to_fac AS facility, to_x AS x_coord, to_y AS y_coord, obsv_time AS last_updt_time,
       'location' AS source
FROM location_hist
