-- uses: labelled_stays
-- Every labelled stay paired with every note row of its admission and patient.
SELECT s.stay_id, d.note_id, d.charttime, d.text
FROM labelled_stays s JOIN discharge d ON s.hadm_id = d.hadm_id AND s.subject_id = d.subject_id
