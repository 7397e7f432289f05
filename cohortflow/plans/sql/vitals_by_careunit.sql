-- Readings of each vital sign during each transfer through a care unit.
WITH readings AS (
    UNPIVOT (SELECT subject_id, charttime, heart_rate, sbp, dbp, mbp, sbp_ni, dbp_ni, mbp_ni,
                    resp_rate, temperature, spo2, glucose FROM vitalsign)
    ON COLUMNS(* EXCLUDE (subject_id, charttime)) INTO NAME vital VALUE reading
)
SELECT t.transfer_id, r.vital, t.careunit, count(*) AS n, avg(r.reading) AS avg_value,
       min(r.reading) AS min_value, max(r.reading) AS max_value
FROM transfers t
JOIN readings r
  ON r.subject_id = t.subject_id AND r.charttime >= t.intime
 AND (r.charttime < t.outtime OR t.outtime IS NULL)
WHERE t.careunit IS NOT NULL AND NOT isnan(r.reading)
GROUP BY t.transfer_id, r.vital, t.careunit
