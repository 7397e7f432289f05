-- uses: cohort_features
-- count, mean, sample std, min, interpolated quartiles and max per numeric column.
WITH num AS (
    SELECT COLUMNS(lambda c: c NOT IN ('admission_type', 'note_id', 'gender', 'text', 'race',
                                  'insurance', 'charttime', 'outtime'))::DOUBLE
    FROM cohort_features
),
cells AS (
    FROM num UNPIVOT INCLUDE NULLS (value FOR "column" IN (
        hadm_id, subject_id, stay_id, age, los, readmitted_next, is_readmission, days_between_admissions,
        days_since_last_admission, prior_admissions, weight, height, bmi, avg_heart_rate, avg_sbp,
        avg_dbp, avg_mbp, avg_sbp_ni, avg_dbp_ni, avg_mbp_ni, avg_resp_rate, avg_temperature,
        avg_spo2, avg_glucose, max_heart_rate, max_sbp, max_dbp, max_mbp, max_sbp_ni, max_dbp_ni,
        max_mbp_ni, max_resp_rate, max_temperature, max_spo2, max_glucose, min_heart_rate,
        min_sbp, min_dbp, min_mbp, min_sbp_ni, min_dbp_ni, min_mbp_ni, min_resp_rate, min_temperature,
        min_spo2, min_glucose, last_heart_rate, last_sbp, last_dbp, last_mbp, last_sbp_ni,
        last_dbp_ni, last_mbp_ni, last_resp_rate, last_temperature, last_spo2, last_glucose,
        hemoglobin, platelets, wbc, albumin, aniongap, bicarbonate, bun, calcium, chloride,
        creatinine, glucose, sodium, potassium, d_dimer, inr, alt, alp, ast, amylase, bilirubin_total,
        bilirubin_direct, bilirubin_indirect, ck_cpk, ck_mb, ggt, oasis, sofa, gcs, apsiii,
        lods, aki_stage, charlson))
)
SELECT "column", CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM cells GROUP BY "column"
