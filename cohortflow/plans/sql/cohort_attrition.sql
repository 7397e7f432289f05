-- uses: labelled_stays
-- Rows, stays and patients after each stage of building the feature table.
WITH vital_stays AS (SELECT DISTINCT stay_id FROM vitalsign),
oasis_stays AS (SELECT DISTINCT stay_id FROM oasis),
body_stays AS (
    SELECT DISTINCT w.stay_id FROM first_day_weight w JOIN first_day_height h ON w.stay_id = h.stay_id
),
joined AS (
    SELECT s.stay_id, s.subject_id, s.outtime, s.rn, p.dod, d.note_id, d.charttime, d.text, d.hadm_id,
           (p.dod IS NULL OR CAST(p.dod AS TIMESTAMP) >= s.outtime) AS alive,
           (p.dod IS NULL OR s.rn > 1
            OR date_sub('day', s.outtime, CAST(p.dod AS TIMESTAMP)) > 30) AS uncensored
    FROM discharge d
    JOIN labelled_stays s ON d.hadm_id = s.hadm_id AND d.subject_id = s.subject_id
    JOIN patients p ON d.subject_id = p.subject_id
    JOIN admissions a ON d.hadm_id = a.hadm_id
    JOIN charlson c ON d.hadm_id = c.hadm_id
    WHERE s.stay_id IN (SELECT stay_id FROM vital_stays)
      AND s.stay_id IN (SELECT stay_id FROM first_day_lab)
      AND s.stay_id IN (SELECT stay_id FROM oasis_stays)
      AND s.stay_id IN (SELECT stay_id FROM body_stays)
),
stage4 AS (SELECT * FROM joined WHERE coalesce(alive, false) AND coalesce(uncensored, false)),
distinct_rows AS (SELECT DISTINCT stay_id, subject_id, hadm_id, note_id, charttime, text FROM stage4)
SELECT 1 AS stage_order, 'emergency_stays' AS stage, count(*) AS n_rows,
       count(DISTINCT stay_id) AS n_stays, count(DISTINCT subject_id) AS n_subjects
FROM labelled_stays
UNION ALL
SELECT 2, 'joined', count(*), count(DISTINCT stay_id), count(DISTINCT subject_id) FROM joined
UNION ALL
SELECT 3, 'alive_at_discharge', count(*), count(DISTINCT stay_id), count(DISTINCT subject_id)
FROM joined WHERE coalesce(alive, false)
UNION ALL
SELECT 4, 'uncensored', count(*), count(DISTINCT stay_id), count(DISTINCT subject_id) FROM stage4
UNION ALL
SELECT 5, 'distinct', count(*), count(DISTINCT stay_id), count(DISTINCT subject_id) FROM distinct_rows
