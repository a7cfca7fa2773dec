-- One row per distinct prefix code: its earliest line and that line's description.
SELECT upc, line_no AS priority, description
FROM prefix_catalog p
WHERE upc IS NOT NULL AND line_no = (SELECT min(line_no) FROM prefix_catalog q WHERE q.upc = p.upc)
