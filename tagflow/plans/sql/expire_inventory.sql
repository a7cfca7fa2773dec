-- Inventory rows refreshed within 7 days before the as-of time, or later.
SELECT * FROM upc_inv_loc
WHERE last_updt_time >= TIMESTAMPTZ '2026-03-03 00:00:00+00' - INTERVAL 7 DAY
