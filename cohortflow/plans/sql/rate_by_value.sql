-- uses: cohort_features
-- Readmission rate per insurance value of the feature table.
SELECT insurance AS value, count(*) AS n, 100.0 * avg(readmitted_next) AS rate_pct
FROM cohort_features
WHERE insurance IS NOT NULL AND readmitted_next IS NOT NULL
GROUP BY insurance
