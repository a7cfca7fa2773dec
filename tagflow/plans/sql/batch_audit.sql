-- Received, accepted and rejected messages per feed and 25-second arrival batch from 2026-03-02 00:00 UTC.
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
  FROM q),
b AS (
  SELECT feed, floor((epoch_us(arrived_at) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 25000000)::BIGINT AS k,
         (has_epc AND t IS NOT NULL) AS accepted
  FROM r)
SELECT feed, make_timestamptz(epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00') + k * 25000000) AS batch_start,
       count(*)::BIGINT AS received, sum(accepted::INT)::BIGINT AS accepted, (count(*) - sum(accepted::INT))::BIGINT AS rejected
FROM b GROUP BY feed, k
