-- Inventory keys whose stamp is over 120 s but at most 7 days old, with their number per facility.
SELECT facility, upc_nbr, floor, zone_name, qty, last_updt_time, count(*) OVER (PARTITION BY facility)::BIGINT AS facility_places
FROM upc_inv_loc
WHERE last_updt_time < TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 120 SECOND
  AND last_updt_time >= TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 7 DAY
