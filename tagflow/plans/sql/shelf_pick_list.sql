-- For each product short on its department's shelf: its most recently seen tags elsewhere in the facility, up to the shortfall.
WITH short AS ({shelf_replenishment}),
master AS ({refresh_tag_master}),
c AS (
  SELECT m.*, s.shortfall, d.floor AS shelf_floor, d.zone_name AS shelf_zone,
         row_number() OVER (PARTITION BY m.upc_nbr ORDER BY m.last_obsv_time DESC NULLS LAST, m.epc_nbr) AS pick
  FROM short s JOIN dept d ON d.dept_nbr = s.dept_nbr JOIN master m ON m.upc_nbr = s.upc_nbr AND m.facility = d.facility
  WHERE coalesce(nullif(m.zone_name, ''), 'ABSENT') <> 'ABSENT'
    AND NOT coalesce(coalesce(nullif(m.floor, ''), 'ABSENT') = d.floor AND m.zone_name = d.zone_name, false))
SELECT upc_nbr, pick, epc_nbr, facility, floor, zone_name, shelf_floor, shelf_zone FROM c WHERE pick <= shortfall
