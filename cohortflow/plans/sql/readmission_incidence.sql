-- uses: labelled_stays, exclude_death_in_stay
WITH times AS (
  SELECT greatest(days_between_admissions, 0) * (days_between_admissions IS NOT NULL OR NULL)::INT AS r,
         datesub('day', outtime, dod::TIMESTAMP) AS d,
         datesub('day', outtime, (SELECT max(outtime) FROM icustays)) AS c
  FROM labelled_stays LEFT JOIN patients USING (subject_id)
  WHERE stay_id IN (SELECT stay_id FROM exclude_death_in_stay) AND outtime IS NOT NULL
), leaving AS (
  SELECT least(r, d, c) AS day, count(*) AS n,
         count(*) FILTER (r <= least(r, d, c)) AS readmitted,
         count(*) FILTER (d <= least(r, d, c) AND (r IS NULL OR r > d)) AS died
  FROM times GROUP BY day
), risk AS (
  SELECT *, sum(n) OVER (ORDER BY day DESC) AS at_risk FROM leaving
), free AS (
  SELECT *, (SELECT coalesce(product(1 - (e.readmitted + e.died) / e.at_risk), 1) FROM risk e WHERE e.day < risk.day) AS s
  FROM risk
)
SELECT day::BIGINT AS day, at_risk::BIGINT AS at_risk, readmitted, died, n - readmitted - died AS censored,
       sum(s * readmitted / at_risk) OVER (ORDER BY day) AS readmission_incidence,
       sum(s * died / at_risk) OVER (ORDER BY day) AS death_incidence
FROM free
