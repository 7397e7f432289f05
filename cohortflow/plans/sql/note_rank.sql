-- uses: labelled_stays
-- Earlier notes of each stay's patient ranked newest first, ties sharing a rank.
SELECT s.stay_id, d.note_id, d.charttime,
       CAST(rank() OVER (PARTITION BY s.stay_id ORDER BY d.charttime DESC) AS INTEGER) AS note_rank
FROM labelled_stays s JOIN discharge d ON s.subject_id = d.subject_id
WHERE d.charttime < s.intime
