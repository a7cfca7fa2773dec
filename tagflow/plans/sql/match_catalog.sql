-- Catalog code of each distinct location tag id: the earliest catalog line equal to its first
-- 4, 7, 9 or 11 characters, else the first 11 characters.
WITH ids AS (SELECT DISTINCT epc_nbr FROM location_hist),
cand AS (
  SELECT i.epc_nbr, min(c.line_no) AS line
  FROM ids i JOIN prefix_catalog c
    ON length(c.upc) IN (4, 7, 9, 11) AND length(i.epc_nbr) >= length(c.upc)
   AND substr(i.epc_nbr, 1, length(c.upc)) = c.upc
  GROUP BY i.epc_nbr)
SELECT i.epc_nbr, coalesce(c.upc, substr(i.epc_nbr, 1, 11)) AS code, cand.line AS matched_line
FROM ids i LEFT JOIN cand ON i.epc_nbr = cand.epc_nbr
LEFT JOIN prefix_catalog c ON c.line_no = cand.line
