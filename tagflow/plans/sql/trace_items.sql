-- Each tag's stays in zones and doors passed, numbered in order of time; a report comes before a crossing of the same time.
WITH {tag_products},
e AS (
  SELECT epc_nbr, obsv_time AS t, 'zone' AS kind, to_fac AS site, to_zone AS place, NULL AS direction FROM location_hist
  UNION ALL
  SELECT epc_nbr, observation_time, 'door', job_name, threshold, to_zone FROM crossing_hist),
p AS (
  SELECT *, lag(kind) OVER w AS pk, lag(site) OVER w AS ps, lag(place) OVER w AS pp
  FROM e WINDOW w AS (PARTITION BY epc_nbr ORDER BY t, kind DESC)),
n AS (
  SELECT *, sum(CASE WHEN pk = 'zone' AND kind = 'zone' AND ps IS NOT DISTINCT FROM site AND pp IS NOT DISTINCT FROM place THEN 0 ELSE 1 END)
            OVER (PARTITION BY epc_nbr ORDER BY t, kind DESC ROWS UNBOUNDED PRECEDING) AS step
  FROM p)
SELECT n.epc_nbr, step::BIGINT AS step, upc_nbr, kind, site, place, direction, min(t) AS start_time, max(t) AS end_time, count(*)::BIGINT AS events
FROM n JOIN res ON res.epc_nbr = n.epc_nbr
GROUP BY ALL
