-- uses: cohort_features
-- BMI of each feature row in right-closed labelled ranges of its rounded-up value.
SELECT stay_id, note_id, bmi AS value,
       CAST(CASE WHEN ceil(bmi) <= 18.5 THEN 0 WHEN ceil(bmi) <= 25 THEN 1 WHEN ceil(bmi) <= 30 THEN 2
                 WHEN ceil(bmi) <= 35 THEN 3 WHEN ceil(bmi) <= 40 THEN 4 ELSE 5 END AS INTEGER) AS bin_index,
       CASE WHEN ceil(bmi) <= 18.5 THEN '<18.5' WHEN ceil(bmi) <= 25 THEN '18.5-25'
            WHEN ceil(bmi) <= 30 THEN '25-30' WHEN ceil(bmi) <= 35 THEN '30-35'
            WHEN ceil(bmi) <= 40 THEN '35-40' ELSE '>40' END AS bin_label
FROM cohort_features
WHERE bmi IS NOT NULL
