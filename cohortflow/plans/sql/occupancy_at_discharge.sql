-- uses: labelled_stays
-- Other patients in the care unit at the end of each stay.
SELECT s.stay_id, i.last_careunit AS careunit,
       count(DISTINCT t.subject_id) AS occupancy, any_value(s.readmitted_next) AS readmitted_next
FROM labelled_stays s
JOIN icustays i USING (stay_id)
LEFT JOIN transfers t
  ON t.careunit = i.last_careunit AND t.subject_id <> s.subject_id
 AND t.intime <= s.outtime AND (t.outtime > s.outtime OR t.outtime IS NULL)
WHERE s.outtime IS NOT NULL
GROUP BY s.stay_id, i.last_careunit
