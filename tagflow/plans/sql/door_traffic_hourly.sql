-- Crossings per door job, door, direction and UTC hour.
SELECT job_name, threshold, to_zone, date_trunc('hour', observation_time) AS hour, count(*)::BIGINT AS crossings,
       count(DISTINCT epc_nbr)::BIGINT AS tags, avg(confidence) AS avg_confidence
FROM crossing_hist GROUP BY 1, 2, 3, 4
