-- uses: cohort_features
-- Feature-table rows per value of gender or prior-stay count and readmission class.
SELECT 'gender' AS "column", gender AS value, readmitted_next, count(*) AS n
FROM cohort_features WHERE gender IS NOT NULL AND readmitted_next IS NOT NULL
GROUP BY gender, readmitted_next
UNION ALL
SELECT 'prior_admissions', CAST(prior_admissions AS VARCHAR), readmitted_next, count(*)
FROM cohort_features WHERE prior_admissions IS NOT NULL AND readmitted_next IS NOT NULL
GROUP BY prior_admissions, readmitted_next
