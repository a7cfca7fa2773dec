-- Events of both histories no older than 120 s before 2026-03-03 00:00 UTC (later ones stay).
SELECT 'location' AS feed, epc_nbr, obsv_time AS event_time FROM location_hist
WHERE obsv_time >= TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 120 SECOND
UNION ALL
SELECT 'crossing', epc_nbr, observation_time FROM crossing_hist
WHERE observation_time >= TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 120 SECOND
