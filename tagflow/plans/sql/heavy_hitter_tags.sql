-- Tags with at least 1% of all location rows, with exact counts.
WITH c AS (SELECT epc_nbr, count(*)::BIGINT AS n FROM location_hist GROUP BY 1),
t AS (SELECT count(*) AS total FROM location_hist)
SELECT epc_nbr, n AS est_reports, n / total AS share FROM c, t WHERE n >= 0.01 * total
