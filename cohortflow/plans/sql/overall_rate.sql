-- uses: cohort_features
-- Rows and overall readmission rate of the feature table.
SELECT count(*) AS n, CAST(sum(readmitted_next) AS BIGINT) AS readmitted,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * sum(readmitted_next) / count(*) END AS rate_pct
FROM cohort_features
