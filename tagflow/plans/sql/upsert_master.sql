-- Merged states upserted into the stored master: an update replaces a stored row only when strictly
-- newer; a new tag's code is ABSENT, a known tag keeps its stored code; kept stored rows get source null.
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
  WHERE observation_time = (SELECT max(x.observation_time) FROM crossing_hist x WHERE x.epc_nbr = h.epc_nbr)),
u AS (
  SELECT l.* FROM l LEFT JOIN c ON l.epc_nbr = c.epc_nbr WHERE c.epc_nbr IS NULL OR l.last_obsv_time >= c.last_obsv_time
  UNION ALL
  SELECT c.* FROM c LEFT JOIN l ON l.epc_nbr = c.epc_nbr WHERE l.epc_nbr IS NULL OR c.last_obsv_time > l.last_obsv_time),
j AS (
  SELECT m.epc_nbr AS m_epc, m.last_obsv_time AS m_t, m.tag_id AS m_tag, m.zone_name AS m_zone, m.floor AS m_floor,
         m.facility AS m_fac, m.x_coord AS m_x, m.y_coord AS m_y, m.last_updt_time AS m_u, m.upc_nbr AS m_upc,
         u.*,
         (m.epc_nbr IS NULL OR coalesce(u.last_obsv_time > m.last_obsv_time, false)) AND u.epc_nbr IS NOT NULL AS take
  FROM tag_master m FULL OUTER JOIN u ON m.epc_nbr = u.epc_nbr)
SELECT CASE WHEN take THEN epc_nbr ELSE m_epc END AS epc_nbr,
       CASE WHEN take THEN last_obsv_time ELSE m_t END AS last_obsv_time,
       CASE WHEN take THEN tag_id ELSE m_tag END AS tag_id,
       CASE WHEN take THEN zone_name ELSE m_zone END AS zone_name,
       CASE WHEN take THEN floor ELSE m_floor END AS floor,
       CASE WHEN take THEN facility ELSE m_fac END AS facility,
       CASE WHEN take THEN x_coord ELSE m_x END AS x_coord,
       CASE WHEN take THEN y_coord ELSE m_y END AS y_coord,
       CASE WHEN take THEN last_updt_time ELSE m_u END AS last_updt_time,
       CASE WHEN take THEN coalesce(m_upc, 'ABSENT') ELSE m_upc END AS upc_nbr,
       CASE WHEN take THEN source ELSE NULL END AS source
FROM j
