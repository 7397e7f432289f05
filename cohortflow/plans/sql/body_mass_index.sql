-- First-day weight paired with height per stay, and body mass index.
SELECT w.stay_id, CASE WHEN isnan(w.weight) THEN NULL ELSE w.weight END AS weight,
       CASE WHEN isnan(h.height) THEN NULL ELSE h.height END AS height,
       CASE WHEN h.height = 0 OR isnan(h.height) OR isnan(w.weight) THEN NULL
            ELSE w.weight / pow(h.height / 100, 2) END AS bmi
FROM first_day_weight w JOIN first_day_height h ON w.stay_id = h.stay_id
