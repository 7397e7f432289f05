-- uses: cohort_features
WITH held AS (
  SELECT readmitted_next AS label,
         unnest(list_distinct(list_transform(regexp_extract_all(text, '\p{L}+'), lambda w: lower(w)))) AS word
  FROM cohort_features
), total AS (
  SELECT count(*) FILTER (readmitted_next = 0) AS t_0, count(*) FILTER (readmitted_next = 1) AS t_1 FROM cohort_features
)
SELECT word, count(*) FILTER (label = 0) AS n_0, count(*) FILTER (label = 1) AS n_1,
       ((n_1 + 0.5) / (any_value(t_1) - n_1 + 0.5)) / ((n_0 + 0.5) / (any_value(t_0) - n_0 + 0.5)) AS odds_ratio
FROM held, total GROUP BY word
