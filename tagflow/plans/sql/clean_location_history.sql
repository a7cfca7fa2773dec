-- Location reports with the usual spelling of each zone; zones and positions missing for at most 10 s filled from neighbours.
WITH b AS (
  SELECT *, epoch_us(obsv_time) AS us, nullif(trim(to_zone, ' ' || chr(9)), '') AS name,
         coalesce(NOT isnan(to_x) AND NOT isnan(to_y) AND NOT (to_x = 0 AND to_y = 0), false) AS placed
  FROM location_hist),
n AS (SELECT to_fac AS fac, lower(name) AS folded, name AS zone, count(*) AS n FROM b WHERE name IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY fac, folded ORDER BY n DESC, zone) = 1),
z AS (SELECT b.*, best.zone FROM b LEFT JOIN best ON best.fac IS NOT DISTINCT FROM b.to_fac AND best.folded = lower(b.name)),
w AS (
  SELECT *,
         last_value(CASE WHEN zone IS NOT NULL THEN {'us': us, 'fac': to_fac, 'zone': zone} END IGNORE NULLS) OVER before AS pz,
         last_value(CASE WHEN placed THEN {'us': us, 'fac': to_fac, 'x': to_x, 'y': to_y} END IGNORE NULLS) OVER before AS p,
         first_value(CASE WHEN placed THEN {'us': us, 'fac': to_fac, 'x': to_x, 'y': to_y} END IGNORE NULLS) OVER after AS q
  FROM z WINDOW before AS (PARTITION BY epc_nbr ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                after AS (PARTITION BY epc_nbr ORDER BY us RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
f AS (
  SELECT *, coalesce(zone IS NULL AND us - pz.us <= 10000000 AND pz.fac IS NOT DISTINCT FROM to_fac, false) AS zone_filled,
         coalesce(NOT placed AND us - p.us <= 10000000 AND q.us - us <= 10000000 AND p.fac IS NOT DISTINCT FROM to_fac
                  AND q.fac IS NOT DISTINCT FROM to_fac, false) AS position_filled
  FROM w)
SELECT epc_nbr, tag_id, job_id, from_zone, from_floor, CASE WHEN zone_filled THEN pz.zone ELSE zone END AS to_zone, to_floor, from_fac, to_fac,
       from_x, from_y,
       CASE WHEN placed THEN to_x WHEN position_filled THEN p.x + (q.x - p.x) * (us - p.us) / (q.us - p.us) END AS to_x,
       CASE WHEN placed THEN to_y WHEN position_filled THEN p.y + (q.y - p.y) * (us - p.us) / (q.us - p.us) END AS to_y,
       obsv_time, zone_filled, position_filled
FROM f
