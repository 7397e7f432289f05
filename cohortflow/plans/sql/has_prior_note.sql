-- uses: labelled_stays
-- Labelled stays whose patient has a discharge note charted before the stay began.
SELECT s.stay_id, s.subject_id, s.intime
FROM labelled_stays s
WHERE EXISTS (SELECT 1 FROM discharge d
              WHERE d.subject_id = s.subject_id AND d.charttime < s.intime)
