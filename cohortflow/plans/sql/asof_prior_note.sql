-- uses: labelled_stays
-- The patient's latest note strictly before each labelled stay, ties kept.
SELECT stay_id, hadm_id, subject_id, note_id, charttime, text FROM (
    SELECT s.stay_id, s.hadm_id, s.subject_id, d.note_id, d.charttime, d.text,
           rank() OVER (PARTITION BY s.stay_id ORDER BY d.charttime DESC) AS r
    FROM labelled_stays s JOIN discharge d ON s.subject_id = d.subject_id
    WHERE d.charttime < s.intime
) WHERE r = 1
