-- uses: cohort_features_ethnicity
-- Count, distinct values, most frequent value and its frequency per text column.
WITH cells AS (
    SELECT 'admission_type' AS "column", admission_type AS value FROM cohort_features_ethnicity
    UNION ALL SELECT 'note_id', note_id FROM cohort_features_ethnicity
    UNION ALL SELECT 'gender', gender FROM cohort_features_ethnicity
    UNION ALL SELECT 'text', text FROM cohort_features_ethnicity
    UNION ALL SELECT 'race', race FROM cohort_features_ethnicity
    UNION ALL SELECT 'insurance', insurance FROM cohort_features_ethnicity
    UNION ALL SELECT 'ethnicity', ethnicity FROM cohort_features_ethnicity
),
per_value AS (
    SELECT "column", value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL
),
names AS (SELECT DISTINCT "column" FROM cells),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS r FROM per_value
)
SELECT names."column",
       CAST(coalesce((SELECT sum(n) FROM per_value p WHERE p."column" = names."column"), 0) AS BIGINT) AS count,
       CAST((SELECT count(*) FROM per_value p WHERE p."column" = names."column") AS BIGINT) AS "unique",
       r.value AS top, CAST(r.n AS BIGINT) AS freq
FROM names LEFT JOIN ranked r ON r."column" = names."column" AND r.r = 1
