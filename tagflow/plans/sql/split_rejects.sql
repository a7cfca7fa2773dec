-- Messages of either feed that are not accepted, with the first failing reason.
WITH m AS (
  SELECT 'location' AS feed, seq, arrived_at, body FROM location_msgs
  UNION ALL SELECT 'crossing', seq, arrived_at, body FROM crossing_msgs),
p AS (
  SELECT *, coalesce(json_valid(body) AND regexp_matches(body, '^\s*\{'), false) AS is_obj FROM m),
q AS (
  SELECT *, CASE WHEN is_obj THEN json_extract_string(body, '$.observationTime') END AS t_txt,
         CASE WHEN is_obj THEN coalesce(json_type(body, '$.epc') = 'VARCHAR' AND json_extract_string(body, '$.epc') <> '', false) ELSE false END AS has_epc
  FROM p),
r AS (
  SELECT *, CASE WHEN regexp_full_match(t_txt, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?')
                 THEN try_cast(CASE WHEN regexp_matches(t_txt, '(Z|z|[+-]\d{2}(:?\d{2})?)$') THEN t_txt ELSE t_txt || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM q)
SELECT feed, seq, arrived_at, body,
       CASE WHEN NOT is_obj THEN 'malformed' WHEN NOT has_epc THEN 'no_epc' ELSE 'no_time' END AS reason
FROM r
WHERE NOT is_obj OR NOT has_epc OR t IS NULL
