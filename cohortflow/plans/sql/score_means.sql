-- Mean of each severity score per stay, over stays with any score.
WITH keys AS (SELECT stay_id FROM oasis UNION SELECT stay_id FROM score_events),
o AS (SELECT stay_id, avg(oasis) AS oasis FROM oasis GROUP BY stay_id),
e AS (
    SELECT stay_id,
           avg(score_value) FILTER (WHERE score_name = 'sofa_24hours' AND NOT isnan(score_value)) AS sofa,
           avg(score_value) FILTER (WHERE score_name = 'gcs' AND NOT isnan(score_value)) AS gcs,
           avg(score_value) FILTER (WHERE score_name = 'aki_stage_smoothed' AND NOT isnan(score_value)) AS aki_stage,
           avg(score_value) FILTER (WHERE score_name = 'apsiii' AND NOT isnan(score_value)) AS apsiii,
           avg(score_value) FILTER (WHERE score_name = 'lods' AND NOT isnan(score_value)) AS lods
    FROM score_events GROUP BY stay_id
)
SELECT k.stay_id, CAST(o.oasis AS DOUBLE) AS oasis, e.sofa, e.gcs, e.aki_stage, e.apsiii, e.lods
FROM keys k LEFT JOIN o ON k.stay_id = o.stay_id LEFT JOIN e ON k.stay_id = e.stay_id
