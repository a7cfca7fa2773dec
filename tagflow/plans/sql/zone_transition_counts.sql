-- Zone-to-zone moves per facility: rows and distinct tags.
SELECT to_fac, from_zone, to_zone, count(*)::BIGINT AS moves, count(DISTINCT epc_nbr)::BIGINT AS tags
FROM location_hist WHERE from_zone IS NOT NULL AND to_zone IS NOT NULL AND from_zone <> to_zone
GROUP BY 1, 2, 3
