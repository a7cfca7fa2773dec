-- Latest location state and latest crossing state per tag; the later one wins, the location on a tie.
WITH l AS (
  SELECT DISTINCT epc_nbr, obsv_time AS last_obsv_time, tag_id, to_zone AS zone_name, to_floor AS floor,
         to_fac AS facility, to_x AS x_coord, to_y AS y_coord, obsv_time AS last_updt_time, 'location' AS source
  FROM location_hist h
  WHERE obsv_time = (SELECT max(x.obsv_time) FROM location_hist x WHERE x.epc_nbr = h.epc_nbr)),
c AS (
  SELECT DISTINCT epc_nbr, observation_time AS last_obsv_time, 'ABSENT' AS tag_id, threshold AS zone_name,
         job_name AS floor, to_zone AS facility, 0.0::DOUBLE AS x_coord, 0.0::DOUBLE AS y_coord,
         observation_time AS last_updt_time, 'crossing' AS source
  FROM crossing_hist h
  WHERE observation_time = (SELECT max(x.observation_time) FROM crossing_hist x WHERE x.epc_nbr = h.epc_nbr))
SELECT l.* FROM l LEFT JOIN c ON l.epc_nbr = c.epc_nbr
WHERE c.epc_nbr IS NULL OR l.last_obsv_time >= c.last_obsv_time
UNION ALL
SELECT c.* FROM c LEFT JOIN l ON l.epc_nbr = c.epc_nbr
WHERE l.epc_nbr IS NULL OR c.last_obsv_time > l.last_obsv_time
