-- Distinct non-SGTIN location tag ids won by each catalog line, plus one row of fall-backs.
WITH ids AS (SELECT DISTINCT epc_nbr FROM location_hist WHERE NOT CASE WHEN regexp_full_match(epc_nbr, '[0-9A-Fa-f]{24}') THEN (('0x' || substr(epc_nbr, 1, 15))::BIGINT >> 52) = 48 AND ((('0x' || substr(epc_nbr, 1, 15))::BIGINT >> 46) & 7) <= 6 ELSE false END),
cand AS (
  SELECT i.epc_nbr, min(c.line_no) AS line
  FROM ids i JOIN prefix_catalog c
    ON length(c.upc) IN (4, 7, 9, 11) AND length(i.epc_nbr) >= length(c.upc) AND substr(i.epc_nbr, 1, length(c.upc)) = c.upc
  GROUP BY i.epc_nbr),
m AS (SELECT i.epc_nbr, cand.line FROM ids i LEFT JOIN cand ON i.epc_nbr = cand.epc_nbr)
SELECT p.line_no, p.upc, (SELECT count(*) FROM m WHERE m.line = p.line_no)::BIGINT AS tags FROM prefix_catalog p
UNION ALL
SELECT NULL::BIGINT, NULL::VARCHAR, (SELECT count(*) FROM m WHERE m.line IS NULL)::BIGINT
