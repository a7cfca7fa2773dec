-- Accepted messages per feed and arrival hour, with repeats of an earlier body and of an
-- earlier (tag, event time), earlier meaning a smaller seq in the same feed.
WITH lp AS (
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
cp AS (
WITH m AS (
  SELECT seq, arrived_at, body,
         coalesce(json_valid(body) AND regexp_matches(body, '^\s*\{'), false) AS is_obj
  FROM crossing_msgs),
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
       json_extract_string(body, '$.epc') AS epc_nbr, t AS observation_time,
       json_extract_string(body, '$.fromZone') AS from_zone, json_extract_string(body, '$.toZone') AS to_zone,
       json_extract_string(body, '$.threshold') AS threshold,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.confidence'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN try_cast(json_extract_string(body, '$.confidence') AS DOUBLE) END, 0.0) AS confidence,
       json_extract_string(body, '$.jobId') AS job_id, json_extract_string(body, '$.jobName') AS job_name,
       coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.thresholdId'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN try_cast(try_cast(json_extract_string(body, '$.thresholdId') AS DOUBLE) AS BIGINT) END, 0)::BIGINT AS threshold_id
FROM ok
),
l AS (SELECT l.seq, l.arrived_at, l.epc_nbr, l.obsv_time AS t, m.body FROM lp l JOIN location_msgs m ON l.seq = m.seq),
c AS (SELECT c.seq, c.arrived_at, c.epc_nbr, c.observation_time AS t, m.body FROM cp c JOIN crossing_msgs m ON c.seq = m.seq),
a AS (
  SELECT 'location' AS feed, x.*,
         EXISTS (SELECT 1 FROM l y WHERE y.body = x.body AND y.seq < x.seq) AS rep,
         EXISTS (SELECT 1 FROM l y WHERE y.epc_nbr = x.epc_nbr AND y.t = x.t AND y.seq < x.seq) AS same
  FROM l x
  UNION ALL
  SELECT 'crossing', x.*,
         EXISTS (SELECT 1 FROM c y WHERE y.body = x.body AND y.seq < x.seq),
         EXISTS (SELECT 1 FROM c y WHERE y.epc_nbr = x.epc_nbr AND y.t = x.t AND y.seq < x.seq)
  FROM c x)
SELECT feed, date_trunc('hour', arrived_at) AS hour, count(*)::BIGINT AS messages,
       sum(rep::INT)::BIGINT AS repeats, sum(same::INT)::BIGINT AS same_event
FROM a GROUP BY 1, 2
