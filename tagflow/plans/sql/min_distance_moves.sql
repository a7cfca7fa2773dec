-- Location events whose move is at least 5 metres; null coordinates drop out.
SELECT * FROM location_hist WHERE sqrt((to_x - from_x) ^ 2 + (to_y - from_y) ^ 2) >= 5.0
