-- uses: cohort_features
-- Feature rows of stays that no readmission follows.
FROM cohort_features WHERE readmitted_next = 0
