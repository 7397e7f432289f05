-- Discharge notes without whole-row repeats.
SELECT DISTINCT * FROM discharge
