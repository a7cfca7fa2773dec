-- Tags per product and place in the stored master, unknown values as ABSENT.
SELECT CASE WHEN upc_nbr IS NULL OR upc_nbr = '' THEN 'ABSENT' ELSE upc_nbr END AS upc_nbr,
       CASE WHEN floor IS NULL OR floor = '' THEN 'ABSENT' ELSE floor END AS floor,
       CASE WHEN zone_name IS NULL OR zone_name = '' THEN 'ABSENT' ELSE zone_name END AS zone_name,
       CASE WHEN facility IS NULL OR facility = '' THEN 'ABSENT' ELSE facility END AS facility,
       count(*)::BIGINT AS qty, NULL::TIMESTAMPTZ AS last_updt_time
FROM tag_master
GROUP BY 1, 2, 3, 4
