-- uses: cohort_features
-- Readmission rate per rounded-up mean SOFA score.
SELECT CAST(ceil(sofa) AS BIGINT) AS sofa_ceiling, count(*) AS n,
       100.0 * avg(readmitted_next) AS rate_pct
FROM cohort_features
WHERE sofa IS NOT NULL AND readmitted_next IS NOT NULL
GROUP BY 1
