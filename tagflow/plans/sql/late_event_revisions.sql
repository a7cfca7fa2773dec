-- Event-time smoothed rows (stored history plus every accepted message, each key once) that the
-- arrival-batch result lacks or differs from by more than 1e-9 relative in any average.
WITH parsed AS (
WITH m AS (
  SELECT seq, arrived_at, body,
         coalesce(json_valid(body) AND regexp_matches(body, '^\s*\{'), false) AS is_obj
  FROM location_msgs),
p AS (
  SELECT *, CASE WHEN is_obj THEN json_extract_string(body, '$.observationTime') END AS t_txt FROM m),
q AS (
  SELECT *, CASE WHEN regexp_full_match(t_txt, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?')
                 THEN try_cast(CASE WHEN regexp_matches(t_txt, '(Z|z|[+-]\d{2}(:?\d{2})?)$') THEN t_txt ELSE t_txt || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM p),
ok AS (
  SELECT * FROM q
  WHERE is_obj AND json_type(body, '$.epc') = 'VARCHAR' AND json_extract_string(body, '$.epc') <> '' AND t IS NOT NULL)
SELECT seq, arrived_at,
       json_extract_string(body, '$.epc') AS epc_nbr, json_extract_string(body, '$.tagId') AS tag_id,
       json_extract_string(body, '$.jobId') AS job_id,
       json_extract_string(body, '$.fromZone') AS from_zone, json_extract_string(body, '$.fromFloor') AS from_floor,
       json_extract_string(body, '$.toZone') AS to_zone, json_extract_string(body, '$.toFloor') AS to_floor,
       json_extract_string(body, '$.fromFacility') AS from_fac, json_extract_string(body, '$.toFacility') AS to_fac,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.fromX'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN try_cast(json_extract_string(body, '$.fromX') AS DOUBLE) END, 0.0) AS from_x,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.fromY'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN try_cast(json_extract_string(body, '$.fromY') AS DOUBLE) END, 0.0) AS from_y,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.toX'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN try_cast(json_extract_string(body, '$.toX') AS DOUBLE) END, 0.0) AS to_x,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.toY'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN try_cast(json_extract_string(body, '$.toY') AS DOUBLE) END, 0.0) AS to_y,
       t AS obsv_time, json_extract_string(body, '$.jobName') AS job_name
FROM ok
),
ev AS (SELECT *, floor((epoch_us(arrived_at) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 25000000)::BIGINT AS k FROM parsed),
batch AS (SELECT DISTINCT epc_nbr, obsv_time, k FROM ev),
firstmsg AS (SELECT * FROM ev p WHERE seq = (SELECT min(seq) FROM ev q WHERE q.epc_nbr = p.epc_nbr AND q.obsv_time = p.obsv_time)),
hist AS (
  SELECT epc_nbr, obsv_time, from_x, from_y, to_x, to_y, NULL::BIGINT AS avail FROM location_hist
  UNION ALL
  SELECT epc_nbr, obsv_time, from_x, from_y, to_x, to_y, k FROM firstmsg f
  WHERE NOT EXISTS (SELECT 1 FROM location_hist h WHERE h.epc_nbr = f.epc_nbr AND h.obsv_time = f.obsv_time)),
apairs AS (
  SELECT b.epc_nbr, b.k, epoch_us(b.obsv_time) - epoch_us(h.obsv_time) AS age_us, h.from_x, h.from_y, h.to_x, h.to_y
  FROM batch b JOIN hist h
    ON b.epc_nbr = h.epc_nbr AND h.obsv_time BETWEEN b.obsv_time - INTERVAL 10 SECOND AND b.obsv_time
   AND (h.avail IS NULL OR h.avail <= b.k)),
awp AS (SELECT *, CASE WHEN age_us <= 2000000 THEN 0.50 WHEN age_us <= 4000000 THEN 0.25 WHEN age_us <= 6000000 THEN 0.18 ELSE 0.07 END AS w FROM apairs),
ag AS (SELECT epc_nbr, k,
       sum(from_x) / count(*) AS from_x_ma, sum(from_y) / count(*) AS from_y_ma,
       sum(to_x) / count(*) AS to_x_ma, sum(to_y) / count(*) AS to_y_ma,
       sum(w * from_x) / sum(w) AS from_x_wma, sum(w * from_y) / sum(w) AS from_y_wma,
       sum(w * to_x) / sum(w) AS to_x_wma, sum(w * to_y) / sum(w) AS to_y_wma
FROM awp
GROUP BY epc_nbr, k),
arrival AS (
  SELECT epc_nbr, from_x_ma, from_y_ma, to_x_ma, to_y_ma, from_x_wma, from_y_wma, to_x_wma, to_y_wma,
         make_timestamptz(epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') + (k + 1) * 25000000) AS calc_time
  FROM ag),
full_h AS (SELECT epc_nbr, obsv_time, from_x, from_y, to_x, to_y FROM hist),
e AS (
  SELECT epc_nbr, obsv_time, floor((epoch_us(obsv_time) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 25000000)::BIGINT AS k
  FROM full_h),
epairs AS (
  SELECT e.epc_nbr, e.k, epoch_us(e.obsv_time) - epoch_us(h.obsv_time) AS age_us, h.from_x, h.from_y, h.to_x, h.to_y
  FROM e JOIN full_h h
    ON e.epc_nbr = h.epc_nbr AND h.obsv_time BETWEEN e.obsv_time - INTERVAL 10 SECOND AND e.obsv_time),
ewp AS (SELECT *, CASE WHEN age_us <= 2000000 THEN 0.50 WHEN age_us <= 4000000 THEN 0.25 WHEN age_us <= 6000000 THEN 0.18 ELSE 0.07 END AS w FROM epairs),
eg AS (SELECT epc_nbr, k,
       sum(from_x) / count(*) AS from_x_ma, sum(from_y) / count(*) AS from_y_ma,
       sum(to_x) / count(*) AS to_x_ma, sum(to_y) / count(*) AS to_y_ma,
       sum(w * from_x) / sum(w) AS from_x_wma, sum(w * from_y) / sum(w) AS from_y_wma,
       sum(w * to_x) / sum(w) AS to_x_wma, sum(w * to_y) / sum(w) AS to_y_wma
FROM ewp
GROUP BY epc_nbr, k),
evt AS (
  SELECT *, make_timestamptz(epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') + (k + 1) * 25000000) AS calc_time FROM eg)
SELECT v.epc_nbr, v.calc_time,
       CASE WHEN a.epc_nbr IS NULL THEN 'missing' ELSE 'changed' END AS reason
FROM evt v LEFT JOIN arrival a ON a.epc_nbr = v.epc_nbr AND a.calc_time = v.calc_time
WHERE a.epc_nbr IS NULL
   OR abs(v.from_x_ma - a.from_x_ma) > 1e-9 * greatest(abs(v.from_x_ma), abs(a.from_x_ma))
   OR abs(v.from_y_ma - a.from_y_ma) > 1e-9 * greatest(abs(v.from_y_ma), abs(a.from_y_ma))
   OR abs(v.to_x_ma - a.to_x_ma) > 1e-9 * greatest(abs(v.to_x_ma), abs(a.to_x_ma))
   OR abs(v.to_y_ma - a.to_y_ma) > 1e-9 * greatest(abs(v.to_y_ma), abs(a.to_y_ma))
   OR abs(v.from_x_wma - a.from_x_wma) > 1e-9 * greatest(abs(v.from_x_wma), abs(a.from_x_wma))
   OR abs(v.from_y_wma - a.from_y_wma) > 1e-9 * greatest(abs(v.from_y_wma), abs(a.from_y_wma))
   OR abs(v.to_x_wma - a.to_x_wma) > 1e-9 * greatest(abs(v.to_x_wma), abs(a.to_x_wma))
   OR abs(v.to_y_wma - a.to_y_wma) > 1e-9 * greatest(abs(v.to_y_wma), abs(a.to_y_wma))
