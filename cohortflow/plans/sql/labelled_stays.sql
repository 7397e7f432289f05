-- Emergency ICU stays with neighbour gaps, 30-day readmission labels,
-- prior-stay count and recency rank (elapsed whole days).
WITH emergency AS (
    SELECT hadm_id FROM admissions
    WHERE admission_type IN ('AMBULATORY OBSERVATION', 'DIRECT EMER.', 'URGENT', 'EW EMER.',
                             'DIRECT OBSERVATION', 'EU OBSERVATION', 'OBSERVATION ADMIT')
),
stays AS (
    SELECT stay_id, hadm_id, subject_id, intime, outtime, los
    FROM icustays WHERE hadm_id IN (SELECT hadm_id FROM emergency)
),
sequenced AS (
    SELECT *,
           LEAD(intime) OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS next_intime,
           LAG(outtime) OVER (PARTITION BY subject_id ORDER BY intime, stay_id) AS prev_outtime,
           ROW_NUMBER() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) - 1 AS prior_admissions,
           ROW_NUMBER() OVER (PARTITION BY subject_id ORDER BY outtime DESC NULLS LAST, stay_id DESC) AS rn
    FROM stays
),
gaps AS (
    SELECT *,
           date_sub('day', outtime, next_intime) AS days_between_admissions,
           date_sub('day', prev_outtime, intime) AS days_since_last_admission
    FROM sequenced
)
SELECT stay_id, subject_id, intime, outtime, next_intime, prev_outtime,
       CAST(days_between_admissions AS BIGINT) AS days_between_admissions,
       CAST(days_since_last_admission AS BIGINT) AS days_since_last_admission,
       CAST(CASE WHEN days_between_admissions < 30 THEN 1 ELSE 0 END AS BIGINT) AS readmitted_next,
       CAST(CASE WHEN days_since_last_admission < 30 THEN 1 ELSE 0 END AS BIGINT) AS is_readmission,
       CAST(prior_admissions AS BIGINT) AS prior_admissions,
       CAST(rn AS BIGINT) AS rn,
       hadm_id, los
FROM gaps
