-- Opening stock, arrivals, departures and closing stock per hour, product and place with any move.
WITH {tag_products},
states AS (
  SELECT epc_nbr, last_obsv_time AS t, 0 AS source, facility, zone_name FROM tag_master WHERE last_obsv_time IS NOT NULL
  UNION ALL SELECT epc_nbr, obsv_time, 1, to_fac, to_zone FROM location_hist
  UNION ALL SELECT epc_nbr, observation_time, 2, to_zone, threshold FROM crossing_hist),
one AS (
  SELECT epc_nbr, t, coalesce(nullif(facility, ''), 'ABSENT') AS facility, coalesce(nullif(zone_name, ''), 'ABSENT') AS zone_name
  FROM states QUALIFY row_number() OVER (PARTITION BY epc_nbr, t ORDER BY source) = 1),
p AS (SELECT *, lag(facility) OVER w AS pf, lag(zone_name) OVER w AS pz FROM one WINDOW w AS (PARTITION BY epc_nbr ORDER BY t)),
c AS (SELECT * FROM p WHERE pf IS NULL OR pf <> facility OR pz <> zone_name),
m AS (
  SELECT epc_nbr, t, facility, zone_name, 1 AS arrived, 0 AS departed FROM c
  UNION ALL SELECT epc_nbr, t, pf, pz, 0, 1 FROM c WHERE pf IS NOT NULL),
by_hour AS (
  SELECT date_trunc('hour', t) AS hour, upc_nbr, facility, zone_name, sum(arrived)::BIGINT AS arrived, sum(departed)::BIGINT AS departed
  FROM m JOIN res ON res.epc_nbr = m.epc_nbr GROUP BY ALL),
b AS (SELECT *, sum(arrived - departed) OVER (PARTITION BY upc_nbr, facility, zone_name ORDER BY hour)::BIGINT AS closing FROM by_hour)
SELECT hour, upc_nbr, facility, zone_name, closing - arrived + departed AS opening, arrived, departed, closing FROM b
