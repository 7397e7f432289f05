-- Each vital's value at its latest non-missing time per stay (largest value on ties).
WITH v AS (
    SELECT stay_id, charttime,
           CASE WHEN isnan(heart_rate) THEN NULL ELSE heart_rate END AS heart_rate,
           CASE WHEN isnan(sbp) THEN NULL ELSE sbp END AS sbp,
           CASE WHEN isnan(dbp) THEN NULL ELSE dbp END AS dbp,
           CASE WHEN isnan(mbp) THEN NULL ELSE mbp END AS mbp,
           CASE WHEN isnan(sbp_ni) THEN NULL ELSE sbp_ni END AS sbp_ni,
           CASE WHEN isnan(dbp_ni) THEN NULL ELSE dbp_ni END AS dbp_ni,
           CASE WHEN isnan(mbp_ni) THEN NULL ELSE mbp_ni END AS mbp_ni,
           CASE WHEN isnan(resp_rate) THEN NULL ELSE resp_rate END AS resp_rate,
           CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
           CASE WHEN isnan(spo2) THEN NULL ELSE spo2 END AS spo2,
           CASE WHEN isnan(glucose) THEN NULL ELSE glucose END AS glucose
    FROM vitalsign
)
SELECT stay_id,
       arg_max(heart_rate, (charttime, heart_rate)) FILTER (WHERE heart_rate IS NOT NULL) AS last_heart_rate,
       arg_max(sbp, (charttime, sbp)) FILTER (WHERE sbp IS NOT NULL) AS last_sbp,
       arg_max(dbp, (charttime, dbp)) FILTER (WHERE dbp IS NOT NULL) AS last_dbp,
       arg_max(mbp, (charttime, mbp)) FILTER (WHERE mbp IS NOT NULL) AS last_mbp,
       arg_max(sbp_ni, (charttime, sbp_ni)) FILTER (WHERE sbp_ni IS NOT NULL) AS last_sbp_ni,
       arg_max(dbp_ni, (charttime, dbp_ni)) FILTER (WHERE dbp_ni IS NOT NULL) AS last_dbp_ni,
       arg_max(mbp_ni, (charttime, mbp_ni)) FILTER (WHERE mbp_ni IS NOT NULL) AS last_mbp_ni,
       arg_max(resp_rate, (charttime, resp_rate)) FILTER (WHERE resp_rate IS NOT NULL) AS last_resp_rate,
       arg_max(temperature, (charttime, temperature)) FILTER (WHERE temperature IS NOT NULL) AS last_temperature,
       arg_max(spo2, (charttime, spo2)) FILTER (WHERE spo2 IS NOT NULL) AS last_spo2,
       arg_max(glucose, (charttime, glucose)) FILTER (WHERE glucose IS NOT NULL) AS last_glucose
FROM v GROUP BY stay_id
