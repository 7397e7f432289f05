-- uses: labelled_stays
-- Readmission rate of the labelled cohort per admission insurance.
SELECT a.insurance, count(*) AS n, CAST(sum(s.readmitted_next) AS BIGINT) AS readmitted,
       100.0 * sum(s.readmitted_next) / count(*) AS rate_pct
FROM labelled_stays s JOIN admissions a ON s.hadm_id = a.hadm_id
WHERE a.insurance IS NOT NULL
GROUP BY a.insurance
