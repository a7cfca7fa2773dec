-- Read ids counted per status (hex, uri, invalid) and the first failing reason.
WITH s AS (
  SELECT read_id, epc_text AS id,
         coalesce(regexp_full_match(epc_text, '[0-9A-Fa-f]{24}'), false) AS hex24,
         coalesce(regexp_matches(epc_text, '^(urn:epc:tag:sgtin-96:)?([^.]*)\.([^.]*)\.([^.]*)\.([^.]*)$'), false) AS shaped
  FROM tag_reads),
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
  FROM v)
SELECT CASE WHEN vh THEN 'hex' WHEN vu THEN 'uri' ELSE 'invalid' END AS status,
       CASE WHEN vh OR vu THEN ''
            WHEN id IS NULL THEN 'null' WHEN id = '' THEN 'empty'
            WHEN length(id) = 24 AND NOT hex24 THEN 'not_hex'
            WHEN length(id) = 24 AND header <> 48 THEN 'bad_header'
            WHEN length(id) = 24 AND hp = 7 THEN 'bad_partition'
            WHEN shaped AND NOT coalesce(filter_ok, false) THEN 'bad_filter'
            WHEN shaped AND NOT coalesce(digits_ok, false) THEN 'bad_digits'
            WHEN shaped AND NOT coalesce(serial_ok, false) THEN 'serial_range'
            ELSE 'bad_form' END AS reason, count(*)::BIGINT AS n
FROM w GROUP BY 1, 2
