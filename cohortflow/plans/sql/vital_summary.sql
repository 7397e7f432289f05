-- Mean, maximum and minimum of each vital sign per stay, NULL and NaN skipped.
WITH v AS (
    SELECT stay_id,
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
       avg(heart_rate) AS avg_heart_rate,
       avg(sbp) AS avg_sbp,
       avg(dbp) AS avg_dbp,
       avg(mbp) AS avg_mbp,
       avg(sbp_ni) AS avg_sbp_ni,
       avg(dbp_ni) AS avg_dbp_ni,
       avg(mbp_ni) AS avg_mbp_ni,
       avg(resp_rate) AS avg_resp_rate,
       avg(temperature) AS avg_temperature,
       avg(spo2) AS avg_spo2,
       avg(glucose) AS avg_glucose,
       max(heart_rate) AS max_heart_rate,
       max(sbp) AS max_sbp,
       max(dbp) AS max_dbp,
       max(mbp) AS max_mbp,
       max(sbp_ni) AS max_sbp_ni,
       max(dbp_ni) AS max_dbp_ni,
       max(mbp_ni) AS max_mbp_ni,
       max(resp_rate) AS max_resp_rate,
       max(temperature) AS max_temperature,
       max(spo2) AS max_spo2,
       max(glucose) AS max_glucose,
       min(heart_rate) AS min_heart_rate,
       min(sbp) AS min_sbp,
       min(dbp) AS min_dbp,
       min(mbp) AS min_mbp,
       min(sbp_ni) AS min_sbp_ni,
       min(dbp_ni) AS min_dbp_ni,
       min(mbp_ni) AS min_mbp_ni,
       min(resp_rate) AS min_resp_rate,
       min(temperature) AS min_temperature,
       min(spo2) AS min_spo2,
       min(glucose) AS min_glucose
FROM v GROUP BY stay_id
