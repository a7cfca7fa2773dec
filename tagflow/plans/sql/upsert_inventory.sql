-- Fresh counts of the stored master upserted into the stored inventory at the as-of time;
-- stored keys not counted keep their stamp with quantity 0.
WITH counts AS (
  SELECT CASE WHEN upc_nbr IS NULL OR upc_nbr = '' THEN 'ABSENT' ELSE upc_nbr END AS upc_nbr,
         CASE WHEN floor IS NULL OR floor = '' THEN 'ABSENT' ELSE floor END AS floor,
         CASE WHEN zone_name IS NULL OR zone_name = '' THEN 'ABSENT' ELSE zone_name END AS zone_name,
         CASE WHEN facility IS NULL OR facility = '' THEN 'ABSENT' ELSE facility END AS facility,
         count(*)::BIGINT AS qty
  FROM tag_master GROUP BY 1, 2, 3, 4),
stored AS (SELECT upc_nbr, floor, zone_name, facility, max(last_updt_time) AS t FROM upc_inv_loc GROUP BY 1, 2, 3, 4)
SELECT coalesce(c.upc_nbr, s.upc_nbr) AS upc_nbr, coalesce(c.floor, s.floor) AS floor,
       coalesce(c.zone_name, s.zone_name) AS zone_name, coalesce(c.facility, s.facility) AS facility,
       coalesce(c.qty, 0)::BIGINT AS qty,
       CASE WHEN c.qty IS NOT NULL THEN TIMESTAMPTZ '2026-03-03 00:00:00+00' ELSE s.t END AS last_updt_time
FROM counts c FULL OUTER JOIN stored s
  ON c.upc_nbr = s.upc_nbr AND c.floor = s.floor AND c.zone_name = s.zone_name AND c.facility = s.facility
