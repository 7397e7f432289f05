-- uses: labelled_stays, exclude_death_in_stay, exclude_censored_stay
-- Labelled stays that the feature table lacks, with each reason.
WITH reasons AS (
    SELECT stay_id, hadm_id, subject_id, unnest([
        CASE WHEN (hadm_id, subject_id) NOT IN (SELECT (hadm_id, subject_id) FROM discharge) THEN 'no_note' END,
        CASE WHEN subject_id NOT IN (SELECT subject_id FROM patients) THEN 'no_patient' END,
        CASE WHEN hadm_id NOT IN (SELECT hadm_id FROM charlson) THEN 'no_charlson' END,
        CASE WHEN stay_id NOT IN (SELECT stay_id FROM vitalsign) THEN 'no_vitals' END,
        CASE WHEN stay_id NOT IN (SELECT stay_id FROM first_day_lab) THEN 'no_labs' END,
        CASE WHEN stay_id NOT IN (SELECT stay_id FROM oasis) THEN 'no_oasis' END,
        CASE WHEN stay_id NOT IN (SELECT stay_id FROM first_day_weight) THEN 'no_weight' END,
        CASE WHEN stay_id NOT IN (SELECT stay_id FROM first_day_height) THEN 'no_height' END,
        CASE WHEN subject_id IN (SELECT subject_id FROM patients)
              AND stay_id NOT IN (SELECT stay_id FROM exclude_death_in_stay) THEN 'death_in_stay' END,
        CASE WHEN subject_id IN (SELECT subject_id FROM patients)
              AND stay_id NOT IN (SELECT stay_id FROM exclude_censored_stay) THEN 'censored_stay' END
    ]) AS reason
    FROM labelled_stays
)
SELECT * FROM reasons WHERE reason IS NOT NULL
