-- uses: labelled_stays
-- Labelled stays without a death recorded before the stay ended.
SELECT s.stay_id, s.subject_id, s.outtime, p.dod
FROM labelled_stays s JOIN patients p ON s.subject_id = p.subject_id
WHERE p.dod IS NULL OR CAST(p.dod AS TIMESTAMP) >= s.outtime
