-- The stored master with null or empty text set to ABSENT and null coordinates to 0.
SELECT epc_nbr, last_obsv_time,
       CASE WHEN tag_id IS NULL OR tag_id = '' THEN 'ABSENT' ELSE tag_id END AS tag_id,
       CASE WHEN zone_name IS NULL OR zone_name = '' THEN 'ABSENT' ELSE zone_name END AS zone_name,
       CASE WHEN floor IS NULL OR floor = '' THEN 'ABSENT' ELSE floor END AS floor,
       CASE WHEN facility IS NULL OR facility = '' THEN 'ABSENT' ELSE facility END AS facility,
       coalesce(x_coord, 0.0) AS x_coord, coalesce(y_coord, 0.0) AS y_coord, last_updt_time,
       CASE WHEN upc_nbr IS NULL OR upc_nbr = '' THEN 'ABSENT' ELSE upc_nbr END AS upc_nbr
FROM tag_master
