-- Each tag's most recent crossing: correlated maximum of the time.
SELECT DISTINCT h.*
FROM crossing_hist h
WHERE h.observation_time = (SELECT max(x.observation_time) FROM crossing_hist x WHERE x.epc_nbr = h.epc_nbr)
