-- Heart rate or systolic pressure out of range for at least 30 minutes.
WITH readings AS (
    SELECT stay_id, 'heart_rate' AS vital, charttime, heart_rate AS v, 60 AS lo, 100 AS hi FROM vitalsign
    UNION ALL
    SELECT stay_id, 'sbp', charttime, sbp, 80, 140 FROM vitalsign
),
moments AS (
    SELECT stay_id, vital, charttime,
           CASE WHEN min(v) > any_value(hi) THEN 'high' WHEN max(v) < any_value(lo) THEN 'low' ELSE 'normal' END AS level
    FROM readings WHERE NOT isnan(v)
    GROUP BY stay_id, vital, charttime
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY stay_id, vital ORDER BY charttime)
            - row_number() OVER (PARTITION BY stay_id, vital, level ORDER BY charttime) AS island
    FROM moments
)
SELECT stay_id, vital, min(charttime) AS start_time, level AS direction, max(charttime) AS end_time
FROM numbered
WHERE level <> 'normal'
GROUP BY stay_id, vital, level, island
HAVING max(charttime) >= min(charttime) + INTERVAL 30 MINUTE
