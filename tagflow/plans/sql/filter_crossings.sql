-- Crossings of the door 'DOCK DOOR 1'.
SELECT * FROM crossing_hist WHERE threshold = 'DOCK DOOR 1'
