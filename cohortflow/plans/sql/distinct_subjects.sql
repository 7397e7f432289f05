-- uses: cohort_features
-- Distinct patients and rows of the feature table.
SELECT count(DISTINCT subject_id) AS n_subjects, count(*) AS n_rows FROM cohort_features
