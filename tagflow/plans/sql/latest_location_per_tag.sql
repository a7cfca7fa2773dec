-- Each tag's most recent location event: correlated maximum of the time.
SELECT DISTINCT h.*
FROM location_hist h
WHERE h.obsv_time = (SELECT max(x.obsv_time) FROM location_hist x WHERE x.epc_nbr = h.epc_nbr)
