-- uses: cohort_features_ethnicity
-- Feature-table rows per value of gender, ethnicity and prior-stay count.
SELECT 'gender' AS "column", gender AS value, count(*) AS n
FROM cohort_features WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'ethnicity', ethnicity, count(*) FROM cohort_features_ethnicity
WHERE ethnicity IS NOT NULL GROUP BY ethnicity
UNION ALL
SELECT 'prior_admissions', CAST(prior_admissions AS VARCHAR), count(*)
FROM cohort_features WHERE prior_admissions IS NOT NULL GROUP BY prior_admissions
