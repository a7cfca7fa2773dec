-- Plain and age-weighted averages of one arrival batch, pooled over each tag's lookback pairs.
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
inb AS (SELECT * FROM parsed WHERE arrived_at >= TIMESTAMPTZ '2026-03-02 12:00:00+00' AND arrived_at < TIMESTAMPTZ '2026-03-02 12:00:25+00'),
batch AS (SELECT DISTINCT epc_nbr, obsv_time FROM inb),
bmsg AS (SELECT * FROM inb p WHERE seq = (SELECT min(seq) FROM inb q WHERE q.epc_nbr = p.epc_nbr AND q.obsv_time = p.obsv_time)),
hist AS (
  SELECT epc_nbr, obsv_time, from_x, from_y, to_x, to_y FROM location_hist
  UNION ALL
  SELECT epc_nbr, obsv_time, from_x, from_y, to_x, to_y FROM bmsg b
  WHERE NOT EXISTS (SELECT 1 FROM location_hist h WHERE h.epc_nbr = b.epc_nbr AND h.obsv_time = b.obsv_time)),
pairs AS (
  SELECT b.epc_nbr, b.obsv_time AS batch_time, h.obsv_time AS hist_time,
         epoch_us(b.obsv_time) - epoch_us(h.obsv_time) AS age_us, h.from_x, h.from_y, h.to_x, h.to_y
  FROM batch b JOIN hist h
    ON b.epc_nbr = h.epc_nbr AND h.obsv_time BETWEEN b.obsv_time - INTERVAL 10 SECOND AND b.obsv_time),
wp AS (SELECT *, CASE WHEN age_us <= 2000000 THEN 0.50 WHEN age_us <= 4000000 THEN 0.25 WHEN age_us <= 6000000 THEN 0.18 ELSE 0.07 END AS w FROM pairs)
SELECT epc_nbr,
       sum(from_x) / count(*) AS from_x_ma, sum(from_y) / count(*) AS from_y_ma,
       sum(to_x) / count(*) AS to_x_ma, sum(to_y) / count(*) AS to_y_ma,
       sum(w * from_x) / sum(w) AS from_x_wma, sum(w * from_y) / sum(w) AS from_y_wma,
       sum(w * to_x) / sum(w) AS to_x_wma, sum(w * to_y) / sum(w) AS to_y_wma,
       TIMESTAMPTZ '2026-03-02 12:00:25+00' AS calc_time
FROM wp
GROUP BY epc_nbr
