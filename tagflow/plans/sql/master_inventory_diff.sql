-- Keys whose stored quantity (null as 0) differs from a recount of the refreshed master.
WITH l AS (
  SELECT DISTINCT epc_nbr, obsv_time AS last_obsv_time, tag_id, to_zone AS zone_name, to_floor AS floor,
         to_fac AS facility, to_x AS x_coord, to_y AS y_coord, obsv_time AS last_updt_time, 'location' AS source
  FROM location_hist h
  WHERE obsv_time = (SELECT max(x.obsv_time) FROM location_hist x WHERE x.epc_nbr = h.epc_nbr)),
c AS (
  SELECT DISTINCT epc_nbr, observation_time AS last_obsv_time, 'ABSENT' AS tag_id, threshold AS zone_name,
         job_name AS floor, to_zone AS facility, 0.0::DOUBLE AS x_coord, 0.0::DOUBLE AS y_coord,
         observation_time AS last_updt_time, 'crossing' AS source
  FROM crossing_hist h
  WHERE observation_time = (SELECT max(x.observation_time) FROM crossing_hist x WHERE x.epc_nbr = h.epc_nbr)),
u AS (
  SELECT l.* FROM l LEFT JOIN c ON l.epc_nbr = c.epc_nbr WHERE c.epc_nbr IS NULL OR l.last_obsv_time >= c.last_obsv_time
  UNION ALL
  SELECT c.* FROM c LEFT JOIN l ON l.epc_nbr = c.epc_nbr WHERE l.epc_nbr IS NULL OR c.last_obsv_time > l.last_obsv_time),
ids AS (SELECT DISTINCT epc_nbr FROM u),
s AS (
  SELECT epc_nbr AS tag, epc_nbr AS id,
         coalesce(regexp_full_match(epc_nbr, '[0-9A-Fa-f]{24}'), false) AS hex24,
         coalesce(regexp_matches(epc_nbr, '^(urn:epc:tag:sgtin-96:)?([^.]*)\.([^.]*)\.([^.]*)\.([^.]*)$'), false) AS shaped
  FROM ids),
h AS (
  SELECT *, CASE WHEN hex24 THEN ('0x' || substr(id, 1, 15))::BIGINT END AS top,
         CASE WHEN hex24 THEN ('0x' || substr(id, 16, 9))::BIGINT END AS low,
         regexp_extract(id, '^(urn:epc:tag:sgtin-96:)?([^.]*)\.([^.]*)\.([^.]*)\.([^.]*)$', 2) AS uf, regexp_extract(id, '^(urn:epc:tag:sgtin-96:)?([^.]*)\.([^.]*)\.([^.]*)\.([^.]*)$', 3) AS uc,
         regexp_extract(id, '^(urn:epc:tag:sgtin-96:)?([^.]*)\.([^.]*)\.([^.]*)\.([^.]*)$', 4) AS ui, regexp_extract(id, '^(urn:epc:tag:sgtin-96:)?([^.]*)\.([^.]*)\.([^.]*)\.([^.]*)$', 5) AS us
  FROM s),
v AS (
  SELECT *, top >> 52 AS header, (top >> 46) & 7 AS hp,
         hex24 AND (top >> 52) = 48 AND ((top >> 46) & 7) <= 6 AS valid_hex,
         shaped AND regexp_full_match(uf, '[0-9]+') AND try_cast(uf AS DECIMAL(38,0)) <= 7 AS filter_ok,
         shaped AND regexp_full_match(uc, '[0-9]{6,12}') AND regexp_full_match(ui, '[0-9]+')
                AND regexp_full_match(us, '[0-9]+') AND length(uc) + length(ui) = 13 AS digits_ok,
         shaped AND coalesce(try_cast(us AS DECIMAL(38,0)) < 274877906944, false) AS serial_ok
  FROM h),
w AS (
  SELECT *, coalesce(valid_hex, false) AS vh,
         NOT coalesce(valid_hex, false) AND coalesce(filter_ok AND digits_ok AND serial_ok, false) AS vu
  FROM v),
f AS (
  SELECT *,
         CASE WHEN vh THEN ((top >> 49) & 7)::INT ELSE try_cast(uf AS INT) END AS filter,
         CASE WHEN vh THEN hp::INT ELSE (length(ui) - 1)::INT END AS partition,
         CASE WHEN vh THEN (((top >> 2) & 17592186044415) >> [4, 7, 10, 14, 17, 20, 24][hp + 1]) ELSE try_cast(uc AS BIGINT) END AS company_n,
         CASE WHEN vh THEN (((top >> 2) & 17592186044415) & ((1::BIGINT << [4, 7, 10, 14, 17, 20, 24][hp + 1]) - 1)) ELSE try_cast(ui AS BIGINT) END AS item_n,
         CASE WHEN vh THEN (((top & 3) << 36) | low) ELSE try_cast(us AS BIGINT) END AS serial
  FROM w WHERE vh OR vu),
g AS (
  SELECT *, lpad(company_n::VARCHAR, (greatest(length(company_n::VARCHAR), 12 - partition))::INT, '0') AS company,
         lpad(item_n::VARCHAR, (greatest(length(item_n::VARCHAR), partition + 1))::INT, '0') AS item,
         lpad(company_n::VARCHAR, (greatest(length(company_n::VARCHAR), 11 - partition))::INT, '0')
           || CASE WHEN partition > 0 THEN lpad(item_n::VARCHAR, (greatest(length(item_n::VARCHAR), partition))::INT, '0') ELSE '' END AS upc_body,
         CASE WHEN length(company_n::VARCHAR) <= 12 - partition AND length(item_n::VARCHAR) <= partition + 1 THEN
           substr(lpad(item_n::VARCHAR, partition + 1, '0'), 1, 1) || lpad(company_n::VARCHAR, 12 - partition, '0')
           || substr(lpad(item_n::VARCHAR, partition + 1, '0'), 2) END AS gtin_body
  FROM f),
d AS (
  SELECT *, upc_body || ((10 - list_sum([try_cast(substr(lpad(upc_body, (greatest(length(upc_body), 13))::INT, '0'), i::INT, 1) AS INT) * (CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END) FOR i IN range(1, 14)]) % 10) % 10)::VARCHAR AS upc, gtin_body || ((10 - list_sum([try_cast(substr(lpad(gtin_body, (greatest(length(gtin_body), 13))::INT, '0'), i::INT, 1) AS INT) * (CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END) FOR i IN range(1, 14)]) % 10) % 10)::VARCHAR AS gtin14,
         filter::VARCHAR || '.' || company || '.' || item || '.' || serial::VARCHAR AS uri
  FROM g),
cand AS (
  SELECT t.epc_nbr, min(pc.line_no) AS line
  FROM ids t JOIN prefix_catalog pc
    ON length(pc.upc) IN (4, 7, 9, 11) AND length(t.epc_nbr) >= length(pc.upc) AND substr(t.epc_nbr, 1, length(pc.upc)) = pc.upc
  GROUP BY t.epc_nbr),
res AS (
  SELECT t.epc_nbr, CASE WHEN d.vh THEN d.upc ELSE coalesce(pc.upc, substr(t.epc_nbr, 1, 11)) END AS upc_nbr
  FROM ids t LEFT JOIN d ON d.tag = t.epc_nbr AND d.vh
  LEFT JOIN cand ON cand.epc_nbr = t.epc_nbr
  LEFT JOIN prefix_catalog pc ON pc.line_no = cand.line),
uf AS (
  SELECT u.epc_nbr, u.last_obsv_time, CASE WHEN u.tag_id IS NULL OR u.tag_id = '' THEN 'ABSENT' ELSE u.tag_id END AS tag_id, CASE WHEN u.zone_name IS NULL OR u.zone_name = '' THEN 'ABSENT' ELSE u.zone_name END AS zone_name,
         CASE WHEN u.floor IS NULL OR u.floor = '' THEN 'ABSENT' ELSE u.floor END AS floor, CASE WHEN u.facility IS NULL OR u.facility = '' THEN 'ABSENT' ELSE u.facility END AS facility, coalesce(u.x_coord, 0.0) AS x_coord,
         coalesce(u.y_coord, 0.0) AS y_coord, u.last_updt_time, CASE WHEN res.upc_nbr IS NULL OR res.upc_nbr = '' THEN 'ABSENT' ELSE res.upc_nbr END AS upc_nbr, u.source
  FROM u JOIN res ON res.epc_nbr = u.epc_nbr),
j AS (
  SELECT m.epc_nbr AS m_epc, m.last_obsv_time AS m_t, m.tag_id AS m_tag, m.zone_name AS m_zone, m.floor AS m_floor,
         m.facility AS m_fac, m.x_coord AS m_x, m.y_coord AS m_y, m.last_updt_time AS m_u, m.upc_nbr AS m_upc,
         uf.*,
         (m.epc_nbr IS NULL OR coalesce(uf.last_obsv_time > m.last_obsv_time, false)) AND uf.epc_nbr IS NOT NULL AS take
  FROM tag_master m FULL OUTER JOIN uf ON m.epc_nbr = uf.epc_nbr),
rm AS (
  SELECT CASE WHEN take THEN epc_nbr ELSE m_epc END AS epc_nbr,
         CASE WHEN take THEN last_obsv_time ELSE m_t END AS last_obsv_time,
         CASE WHEN take THEN tag_id ELSE m_tag END AS tag_id,
         CASE WHEN take THEN zone_name ELSE m_zone END AS zone_name,
         CASE WHEN take THEN floor ELSE m_floor END AS floor,
         CASE WHEN take THEN facility ELSE m_fac END AS facility,
         CASE WHEN take THEN x_coord ELSE m_x END AS x_coord,
         CASE WHEN take THEN y_coord ELSE m_y END AS y_coord,
         CASE WHEN take THEN last_updt_time ELSE m_u END AS last_updt_time,
         CASE WHEN take THEN upc_nbr ELSE m_upc END AS upc_nbr,
         CASE WHEN take THEN source ELSE NULL END AS source
  FROM j),
counts AS (
  SELECT CASE WHEN upc_nbr IS NULL OR upc_nbr = '' THEN 'ABSENT' ELSE upc_nbr END AS upc_nbr, CASE WHEN floor IS NULL OR floor = '' THEN 'ABSENT' ELSE floor END AS floor, CASE WHEN zone_name IS NULL OR zone_name = '' THEN 'ABSENT' ELSE zone_name END AS zone_name, CASE WHEN facility IS NULL OR facility = '' THEN 'ABSENT' ELSE facility END AS facility,
         count(*)::BIGINT AS qty
  FROM rm GROUP BY 1, 2, 3, 4),
old AS (
  SELECT upc_nbr, floor, zone_name, facility, coalesce(qty, 0) AS q
  FROM (SELECT *, row_number() OVER (PARTITION BY upc_nbr, floor, zone_name, facility
                                     ORDER BY last_updt_time DESC NULLS LAST, qty DESC NULLS LAST) AS rn
        FROM upc_inv_loc)
  WHERE rn = 1)
SELECT coalesce(o.upc_nbr, c.upc_nbr) AS upc_nbr, coalesce(o.floor, c.floor) AS floor,
       coalesce(o.zone_name, c.zone_name) AS zone_name, coalesce(o.facility, c.facility) AS facility,
       coalesce(o.q, 0)::BIGINT AS old_qty, coalesce(c.qty, 0)::BIGINT AS new_qty,
       (coalesce(c.qty, 0) - coalesce(o.q, 0))::BIGINT AS delta
FROM old o FULL OUTER JOIN counts c
  ON o.upc_nbr = c.upc_nbr AND o.floor = c.floor AND o.zone_name = c.zone_name AND o.facility = c.facility
WHERE coalesce(o.q, 0) <> coalesce(c.qty, 0)
