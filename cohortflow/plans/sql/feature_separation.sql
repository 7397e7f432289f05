-- uses: cohort_features
-- Mean rank of the class-1 rows, less the least that it can be.
WITH cells AS (
  UNPIVOT (SELECT readmitted_next AS label, COLUMNS(* EXCLUDE (hadm_id, subject_id, stay_id, readmitted_next, days_between_admissions,
             admission_type, charttime, outtime, note_id, gender, text, race, insurance))::DOUBLE FROM cohort_features)
  ON COLUMNS(* EXCLUDE label) INTO NAME feature VALUE v
), ranked AS (
  SELECT feature, label, rank() OVER (PARTITION BY feature ORDER BY v)
         + (count(*) OVER (PARTITION BY feature, v) - 1) / 2 AS r
  FROM cells WHERE NOT isnan(v)
)
SELECT feature, count(*) FILTER (label = 0) AS n_0, count(*) FILTER (label = 1) AS n_1,
       CASE WHEN n_0 > 0 AND n_1 > 0
            THEN (sum(r) FILTER (label = 1) - n_1 * (n_1 + 1) / 2) / (n_0 * n_1) END AS auc
FROM ranked GROUP BY feature
