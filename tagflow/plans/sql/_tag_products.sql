ids AS (SELECT epc_nbr FROM location_hist UNION SELECT epc_nbr FROM crossing_hist UNION SELECT epc_nbr FROM tag_master),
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
  LEFT JOIN prefix_catalog pc ON pc.line_no = cand.line)
