-- Location events where the zone changed (exact text; null against a value is a change).
SELECT * FROM location_hist WHERE from_zone IS DISTINCT FROM to_zone
