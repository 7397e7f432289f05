-- uses: labelled_stays
-- Labelled stays kept after dropping a last stay followed by death within 30 days.
SELECT s.stay_id, s.rn, s.readmitted_next
FROM labelled_stays s JOIN patients p ON s.subject_id = p.subject_id
WHERE p.dod IS NULL OR s.rn > 1 OR date_sub('day', s.outtime, CAST(p.dod AS TIMESTAMP)) > 30
