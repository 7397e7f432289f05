-- Admissions of an emergency type with at least one ICU stay.
SELECT hadm_id, admission_type, race, insurance
FROM admissions
WHERE admission_type IN ('AMBULATORY OBSERVATION', 'DIRECT EMER.', 'URGENT', 'EW EMER.',
                         'DIRECT OBSERVATION', 'EU OBSERVATION', 'OBSERVATION ADMIT')
  AND hadm_id IN (SELECT hadm_id FROM icustays)
