-- Outward crossings with the visit that holds the tag's latest report by then, found by an as-of join.
WITH {tag_products},
o AS (SELECT *, lag(to_fac) OVER w AS pf, lag(to_zone) OVER w AS pz, lag(obsv_time) OVER w AS pt
      FROM location_hist WINDOW w AS (PARTITION BY epc_nbr ORDER BY obsv_time)),
visits AS (
  SELECT epc_nbr, to_fac, to_zone, obsv_time,
         max(CASE WHEN pt IS NULL OR pf IS DISTINCT FROM to_fac OR pz IS DISTINCT FROM to_zone THEN obsv_time END)
         OVER (PARTITION BY epc_nbr ORDER BY obsv_time) AS enter_time
  FROM o),
x AS (
  SELECT c.epc_nbr, c.observation_time AS exit_time, c.job_name, c.threshold, res.upc_nbr, v.to_fac AS last_fac, v.to_zone AS last_zone, v.enter_time,
         (epoch_us(c.observation_time) - epoch_us(v.enter_time)) / 1e6 AS dwell_s
  FROM crossing_hist c JOIN res ON res.epc_nbr = c.epc_nbr
  ASOF LEFT JOIN visits v ON v.epc_nbr = c.epc_nbr AND v.obsv_time <= c.observation_time
  WHERE c.to_zone = 'OUT')
SELECT *, avg(dwell_s) OVER (PARTITION BY job_name, threshold, upc_nbr) AS mean_dwell_s FROM x
