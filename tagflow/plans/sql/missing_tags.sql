-- Master tags with no event of either feed in the 24 hours before 2026-03-03 00:00 UTC and a stored
-- last observation before that period (or none).
WITH seen AS (
  SELECT epc_nbr FROM location_hist
  WHERE obsv_time BETWEEN TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-03 00:00:00+00'
  UNION
  SELECT epc_nbr FROM crossing_hist
  WHERE observation_time BETWEEN TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 24 HOUR AND TIMESTAMPTZ '2026-03-03 00:00:00+00')
SELECT epc_nbr, zone_name, facility, upc_nbr, last_obsv_time FROM tag_master m
WHERE (last_obsv_time IS NULL OR last_obsv_time < TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 24 HOUR)
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.epc_nbr = m.epc_nbr)
