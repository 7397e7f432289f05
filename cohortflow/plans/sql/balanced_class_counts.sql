-- uses: cohort_features
-- Rows per class after balancing: both classes have as many rows as class 0.
WITH n0 AS (SELECT count(*) AS n FROM cohort_features WHERE readmitted_next = 0)
SELECT CAST(c AS BIGINT) AS readmitted_next, n
FROM n0, (VALUES (0), (1)) t(c)
WHERE n > 0 AND (c = 0 OR EXISTS (SELECT 1 FROM cohort_features WHERE readmitted_next = 1))
