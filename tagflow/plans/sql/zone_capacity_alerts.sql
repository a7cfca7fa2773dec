-- Hours in which more tags were in a zone at some moment than its capacity: the tags there at the hour's start
-- and at each report of the hour are counted one by one.
WITH v AS (
  SELECT epc_nbr, to_fac, to_zone, obsv_time AS t, lead(obsv_time) OVER (PARTITION BY epc_nbr ORDER BY obsv_time) AS until FROM location_hist),
hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(obsv_time)), date_trunc('hour', max(obsv_time)), INTERVAL 1 HOUR)) AS t FROM location_hist),
moments AS (
  SELECT DISTINCT c.facility, c.zone_name, c.capacity, m.t
  FROM zone_capacity c, (SELECT t, NULL AS f, NULL AS z FROM hours UNION SELECT t, to_fac, to_zone FROM v) m
  WHERE c.capacity IS NOT NULL AND (m.f IS NULL AND m.z IS NULL OR m.f = c.facility AND m.z = c.zone_name)),
counts AS (
  SELECT m.facility, m.zone_name, m.capacity, m.t, count(DISTINCT v.epc_nbr) AS tags
  FROM moments m JOIN v ON v.to_fac = m.facility AND v.to_zone = m.zone_name AND v.t <= m.t AND (v.until IS NULL OR v.until > m.t)
  GROUP BY ALL)
SELECT facility, zone_name, date_trunc('hour', t) AS hour, capacity::BIGINT AS capacity, max(tags)::BIGINT AS peak_tags
FROM counts GROUP BY ALL HAVING max(tags) > capacity
