-- uses: labelled_stays
-- Every (labelled stay, earlier note of the same patient) pair.
SELECT s.stay_id, s.hadm_id, s.subject_id, d.note_id, d.charttime
FROM labelled_stays s JOIN discharge d ON s.subject_id = d.subject_id
WHERE d.charttime < s.intime
