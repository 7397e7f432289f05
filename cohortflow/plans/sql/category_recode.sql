-- uses: race_groups
-- Race text recoded to five ethnicity groups; unlisted values give NULL.
SELECT a.hadm_id, a.race, g.ethnicity
FROM admissions a LEFT JOIN race_groups g ON a.race = g.race
