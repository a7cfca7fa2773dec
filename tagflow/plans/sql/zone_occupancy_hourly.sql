-- Distinct tags and reports per facility, zone and UTC hour.
SELECT to_fac, to_zone, date_trunc('hour', obsv_time) AS hour, count(DISTINCT epc_nbr)::BIGINT AS tags,
       count(*)::BIGINT AS reports
FROM location_hist GROUP BY 1, 2, 3
