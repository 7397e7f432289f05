-- Race text before the first ' - ' separator.
SELECT hadm_id, race,
       CASE WHEN strpos(race, ' - ') > 0 THEN substr(race, 1, strpos(race, ' - ') - 1) ELSE race END
           AS race_prefix
FROM admissions
