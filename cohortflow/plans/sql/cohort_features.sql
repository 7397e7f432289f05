-- uses: labelled_stays, exclude_death_in_stay, exclude_censored_stay, emergency_admissions, attach_notes, body_mass_index, vital_summary, last_observed_vitals, lab_midpoints, score_panel
-- The feature table, put together from the statements of its parts.
FROM (FROM attach_notes SELECT DISTINCT *) note
JOIN (FROM labelled_stays SEMI JOIN exclude_death_in_stay USING (stay_id) SEMI JOIN exclude_censored_stay USING (stay_id)) stay USING (stay_id)
JOIN emergency_admissions adm USING (hadm_id)
JOIN patients person USING (subject_id)
JOIN charlson index ON index.hadm_id = stay.hadm_id
JOIN body_mass_index body USING (stay_id)
JOIN vital_summary vital USING (stay_id)
JOIN last_observed_vitals latest USING (stay_id)
JOIN lab_midpoints lab USING (stay_id)
JOIN score_panel score USING (stay_id)
SELECT stay.hadm_id, adm.admission_type, stay.subject_id, note.charttime, stay.outtime, note.note_id,
       stay.stay_id, person.anchor_age AS age, person.gender, note.text, stay.los,
       stay.readmitted_next, stay.is_readmission, stay.days_between_admissions,
       stay.days_since_last_admission, stay.prior_admissions, body.* EXCLUDE (stay_id), adm.race, adm.insurance,
       vital.* EXCLUDE (stay_id), latest.* EXCLUDE (stay_id), lab.* EXCLUDE (stay_id), score.oasis, score.sofa, score.gcs, score.apsiii, score.lods, score.aki_stage,
       index.charlson_comorbidity_index AS charlson
