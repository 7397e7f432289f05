-- uses: cohort_features
-- Feature columns at positions 63 to 87: last_spo2 through ck_cpk.
SELECT last_spo2, last_glucose, hemoglobin, platelets, wbc, albumin, aniongap, bicarbonate, bun, calcium, chloride, creatinine, glucose, sodium, potassium, d_dimer, inr, alt, alp, ast, amylase, bilirubin_total, bilirubin_direct, bilirubin_indirect, ck_cpk
FROM cohort_features
