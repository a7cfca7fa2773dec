-- Smoothed history of the stored table: every row is a batch event of its 25-second bucket from
-- 2026-03-02 00:00 UTC; pairs with the tag's rows of the ten seconds before; averages per tag and bucket.
WITH e AS (
  SELECT epc_nbr, obsv_time, floor((epoch_us(obsv_time) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 25000000)::BIGINT AS k
  FROM location_hist),
pairs AS (
  SELECT e.epc_nbr, e.k, epoch_us(e.obsv_time) - epoch_us(h.obsv_time) AS age_us, h.from_x, h.from_y, h.to_x, h.to_y
  FROM e JOIN location_hist h
    ON e.epc_nbr = h.epc_nbr AND h.obsv_time BETWEEN e.obsv_time - INTERVAL 10 SECOND AND e.obsv_time),
wp AS (SELECT *, CASE WHEN age_us <= 2000000 THEN 0.50 WHEN age_us <= 4000000 THEN 0.25 WHEN age_us <= 6000000 THEN 0.18 ELSE 0.07 END AS w FROM pairs),
g AS (SELECT epc_nbr, k,
       sum(from_x) / count(*) AS from_x_ma, sum(from_y) / count(*) AS from_y_ma,
       sum(to_x) / count(*) AS to_x_ma, sum(to_y) / count(*) AS to_y_ma,
       sum(w * from_x) / sum(w) AS from_x_wma, sum(w * from_y) / sum(w) AS from_y_wma,
       sum(w * to_x) / sum(w) AS to_x_wma, sum(w * to_y) / sum(w) AS to_y_wma
FROM wp
GROUP BY epc_nbr, k)
SELECT epc_nbr, from_x_ma, from_y_ma, to_x_ma, to_y_ma, from_x_wma, from_y_wma, to_x_wma, to_y_wma,
       make_timestamptz(epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') + (k + 1) * 25000000) AS calc_time
FROM g
