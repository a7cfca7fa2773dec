-- Visits: maximal runs of a tag's consecutive reports in one (facility, zone), null as a value.
WITH o AS (
  SELECT *, lag(to_fac) OVER w AS pf, lag(to_zone) OVER w AS pz, lag(obsv_time) OVER w AS pt
  FROM location_hist WINDOW w AS (PARTITION BY epc_nbr ORDER BY obsv_time)),
b AS (
  SELECT *, sum(CASE WHEN pt IS NULL OR pf IS DISTINCT FROM to_fac OR pz IS DISTINCT FROM to_zone THEN 1 ELSE 0 END)
            OVER (PARTITION BY epc_nbr ORDER BY obsv_time ROWS UNBOUNDED PRECEDING) AS run
  FROM o),
r AS (SELECT epc_nbr, run, any_value(to_fac) AS to_fac, any_value(to_zone) AS to_zone, min(obsv_time) AS enter_time,
             count(*)::BIGINT AS reports FROM b GROUP BY 1, 2),
l AS (SELECT *, lead(enter_time) OVER (PARTITION BY epc_nbr ORDER BY run) AS leave_time FROM r)
SELECT epc_nbr, to_fac, to_zone, enter_time, leave_time,
       (epoch_us(leave_time) - epoch_us(enter_time)) / 1e6 AS dwell_s, reports
FROM l
