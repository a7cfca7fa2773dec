-- Share of 2026-03-02 UTC that each product lay in its department's home zone, and its outages there.
WITH {tag_products},
day AS (SELECT epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') AS d0, epoch_us(TIMESTAMPTZ '2026-03-03 00:00:00+00') AS d1),
states AS (
  SELECT epc_nbr, last_obsv_time AS t, 0 AS source, facility, zone_name FROM tag_master WHERE last_obsv_time IS NOT NULL
  UNION ALL SELECT epc_nbr, obsv_time, 1, to_fac, to_zone FROM location_hist
  UNION ALL SELECT epc_nbr, observation_time, 2, to_zone, threshold FROM crossing_hist),
one AS (
  SELECT epc_nbr, epoch_us(t) AS a, coalesce(nullif(facility, ''), 'ABSENT') AS facility, coalesce(nullif(zone_name, ''), 'ABSENT') AS zone_name
  FROM states QUALIFY row_number() OVER (PARTITION BY epc_nbr, t ORDER BY source) = 1),
p AS (SELECT *, lead(a) OVER (PARTITION BY epc_nbr ORDER BY a) AS b FROM one),
shelf AS (
  SELECT DISTINCT i.upc_nbr, i.dept_nbr, d.facility, d.zone_name FROM item_master i JOIN dept d ON d.dept_nbr = i.dept_nbr
  WHERE d.facility IS NOT NULL AND d.zone_name IS NOT NULL),
-- Times on the shelf, closed by an empty one at the end of the day.
busy AS (
  SELECT s.upc_nbr, greatest(p.a, d0) AS a, least(coalesce(p.b, d1), d1) AS b
  FROM p JOIN res ON res.epc_nbr = p.epc_nbr
  JOIN shelf s ON s.upc_nbr = res.upc_nbr AND s.facility = p.facility AND s.zone_name = p.zone_name, day
  WHERE p.a < d1 AND coalesce(p.b, d1) > d0
  UNION ALL SELECT upc_nbr, d1, d1 FROM shelf, day),
-- Before each of them, the time since the latest end of any that began earlier.
gaps AS (
  SELECT upc_nbr, a - coalesce(max(b) OVER (PARTITION BY upc_nbr ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), d0) AS gap
  FROM busy, day),
out_times AS (
  SELECT upc_nbr, coalesce(sum(gap) FILTER (gap > 0), 0) AS gone, count(*) FILTER (gap > 0) AS outages, greatest(max(gap), 0) AS longest
  FROM gaps GROUP BY upc_nbr)
SELECT s.upc_nbr, s.dept_nbr, (86400000000 - gone) / 86400000000 AS availability, outages, longest / 1000000 AS longest_outage_s
FROM shelf s JOIN out_times o ON o.upc_nbr = s.upc_nbr
