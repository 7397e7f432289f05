-- uses: cohort_features, race_groups
-- The feature table with the recoded ethnicity group.
SELECT f.*, g.ethnicity FROM cohort_features f LEFT JOIN race_groups g ON f.race = g.race
