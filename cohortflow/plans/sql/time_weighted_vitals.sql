-- Mean of each vital sign of a stay over the time that its values held, at most four hours each.
WITH cells AS (
    UNPIVOT (SELECT stay_id, charttime, heart_rate, sbp, dbp, mbp, sbp_ni, dbp_ni, mbp_ni,
                    resp_rate, temperature, spo2, glucose FROM vitalsign)
    ON COLUMNS(* EXCLUDE (stay_id, charttime)) INTO NAME vital VALUE value
), moments AS (
    SELECT stay_id, vital, charttime, avg(value) AS value
    FROM cells WHERE value IS NOT NULL AND NOT isnan(value)
    GROUP BY stay_id, vital, charttime
), held AS (
    SELECT *, CASE WHEN following IS NOT NULL
                   THEN least(date_diff('microsecond', charttime, following) / 3.6e9, 4.0) END AS hours
    FROM (SELECT *, lead(charttime) OVER (PARTITION BY stay_id, vital ORDER BY charttime) AS following FROM moments)
)
SELECT stay_id, vital, count(*) AS n_times, coalesce(sum(hours), 0.0)::DOUBLE AS hours,
       sum(value * hours) / sum(hours) AS time_mean, avg(value) AS plain_mean
FROM held GROUP BY stay_id, vital
