-- uses: cohort_features_ethnicity
-- Readmission rate for twelve breakdowns of the feature table.
WITH f AS (SELECT * FROM cohort_features_ethnicity WHERE readmitted_next IS NOT NULL),
g AS (
    SELECT 'age' AS feature, CAST(NULL AS INTEGER) AS bin_index, CAST(age AS VARCHAR) AS bin_label,
           readmitted_next FROM f WHERE age IS NOT NULL
    UNION ALL
    SELECT 'sofa', NULL, CAST(CAST(ceil(sofa) AS BIGINT) AS VARCHAR), readmitted_next
    FROM f WHERE sofa IS NOT NULL
    UNION ALL
    SELECT 'gcs', CASE WHEN ceil(gcs) <= 4 THEN 0 WHEN ceil(gcs) <= 8 THEN 1 WHEN ceil(gcs) <= 12 THEN 2
                       WHEN ceil(gcs) <= 15 THEN 3 ELSE 4 END,
           CASE WHEN ceil(gcs) <= 4 THEN '<4' WHEN ceil(gcs) <= 8 THEN '4-8'
                WHEN ceil(gcs) <= 12 THEN '8-12' WHEN ceil(gcs) <= 15 THEN '12-15' ELSE '>15' END,
           readmitted_next FROM f WHERE gcs IS NOT NULL
    UNION ALL
    SELECT 'avg_heart_rate',
           CASE WHEN ceil(avg_heart_rate) <= 60 THEN 0 WHEN ceil(avg_heart_rate) <= 100 THEN 1
                WHEN ceil(avg_heart_rate) <= 140 THEN 2 ELSE 3 END,
           CASE WHEN ceil(avg_heart_rate) <= 60 THEN '<60' WHEN ceil(avg_heart_rate) <= 100 THEN '60-100'
                WHEN ceil(avg_heart_rate) <= 140 THEN '100-140' ELSE '>140' END,
           readmitted_next FROM f WHERE avg_heart_rate IS NOT NULL
    UNION ALL
    SELECT 'avg_sbp',
           CASE WHEN ceil(avg_sbp) <= 40 THEN 0 WHEN ceil(avg_sbp) <= 80 THEN 1
                WHEN ceil(avg_sbp) <= 140 THEN 2 WHEN ceil(avg_sbp) <= 160 THEN 3 ELSE 4 END,
           CASE WHEN ceil(avg_sbp) <= 40 THEN '<40' WHEN ceil(avg_sbp) <= 80 THEN '40-80'
                WHEN ceil(avg_sbp) <= 140 THEN '80-140' WHEN ceil(avg_sbp) <= 160 THEN '140-160'
                ELSE '>160' END,
           readmitted_next FROM f WHERE avg_sbp IS NOT NULL
    UNION ALL
    SELECT 'los',
           CASE WHEN ceil(los) <= 1 THEN 0 WHEN ceil(los) <= 3 THEN 1 WHEN ceil(los) <= 5 THEN 2
                WHEN ceil(los) <= 7 THEN 3 WHEN ceil(los) <= 10 THEN 4 WHEN ceil(los) <= 15 THEN 5 ELSE 6 END,
           CASE WHEN ceil(los) <= 1 THEN '<1' WHEN ceil(los) <= 3 THEN '1-3' WHEN ceil(los) <= 5 THEN '3-5'
                WHEN ceil(los) <= 7 THEN '5-7' WHEN ceil(los) <= 10 THEN '7-10'
                WHEN ceil(los) <= 15 THEN '10-15' ELSE '>15' END,
           readmitted_next FROM f WHERE los IS NOT NULL
    UNION ALL
    SELECT 'charlson',
           CASE WHEN charlson <= 1 THEN 0 WHEN charlson <= 3 THEN 1 WHEN charlson <= 5 THEN 2
                WHEN charlson <= 7 THEN 3 WHEN charlson <= 10 THEN 4 WHEN charlson <= 15 THEN 5 ELSE 6 END,
           CASE WHEN charlson <= 1 THEN '<1' WHEN charlson <= 3 THEN '1-3' WHEN charlson <= 5 THEN '3-5'
                WHEN charlson <= 7 THEN '5-7' WHEN charlson <= 10 THEN '7-10'
                WHEN charlson <= 15 THEN '10-15' ELSE '>15' END,
           readmitted_next FROM f WHERE charlson IS NOT NULL
    UNION ALL
    SELECT 'bmi',
           CASE WHEN ceil(bmi) <= 18.5 THEN 0 WHEN ceil(bmi) <= 25 THEN 1 WHEN ceil(bmi) <= 30 THEN 2
                WHEN ceil(bmi) <= 35 THEN 3 WHEN ceil(bmi) <= 40 THEN 4 ELSE 5 END,
           CASE WHEN ceil(bmi) <= 18.5 THEN '<18.5' WHEN ceil(bmi) <= 25 THEN '18.5-25'
                WHEN ceil(bmi) <= 30 THEN '25-30' WHEN ceil(bmi) <= 35 THEN '30-35'
                WHEN ceil(bmi) <= 40 THEN '35-40' ELSE '>40' END,
           readmitted_next FROM f WHERE bmi IS NOT NULL
    UNION ALL
    SELECT 'ethnicity', NULL, ethnicity, readmitted_next FROM f WHERE ethnicity IS NOT NULL
    UNION ALL
    SELECT 'insurance', NULL, insurance, readmitted_next FROM f WHERE insurance IS NOT NULL
    UNION ALL
    SELECT 'gender', NULL, gender, readmitted_next FROM f WHERE gender IS NOT NULL
    UNION ALL
    SELECT 'age_group',
           CASE WHEN age > 85 THEN 17 WHEN age <= 5 THEN 0 ELSE CAST(ceil(age / 5.0) AS INTEGER) - 1 END,
           CASE WHEN age > 85 THEN '>85' WHEN age <= 5 THEN '<5'
                ELSE CAST(5 * (CAST(ceil(age / 5.0) AS INTEGER) - 1) AS VARCHAR) || '-'
                     || CAST(5 * CAST(ceil(age / 5.0) AS INTEGER) AS VARCHAR) END,
           readmitted_next FROM f WHERE age IS NOT NULL
)
SELECT feature, CAST(bin_index AS INTEGER) AS bin_index, bin_label, count(*) AS n,
       100.0 * avg(readmitted_next) AS rate_pct
FROM g GROUP BY feature, bin_index, bin_label
