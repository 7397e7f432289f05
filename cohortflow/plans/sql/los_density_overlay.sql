-- uses: cohort_features
-- Stay-length kernel density scaled to the automatic-bin histogram counts.
WITH v AS (SELECT CAST(los AS DOUBLE) AS x, 1 AS c
           FROM cohort_features WHERE los IS NOT NULL),
total AS (SELECT count(*) AS n_all, min(x) AS lo_all, max(x) AS hi_all,
                 quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM v),
s AS (
    SELECT c, count(*) AS n, min(x) AS lo, max(x) AS hi,
           stddev_samp(x) * pow(count(*), -1.0 / 5) AS h
    FROM v GROUP BY c HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
g AS (SELECT s.*, total.*, unnest(range(200)) AS j FROM s, total),
grid AS (SELECT *, lo + j * (hi - lo) / 199 AS gx FROM g),
sums AS (
    SELECT grid.c, j, gx, n, h, lo, hi, n_all, lo_all, hi_all, q25, q75,
           sum(exp(-0.5 * pow((gx - v.x) / h, 2))) AS k
    FROM grid JOIN v ON v.c = grid.c
    GROUP BY grid.c, j, gx, n, h, lo, hi, n_all, lo_all, hi_all, q25, q75
)
SELECT CAST(j AS INTEGER) AS grid_index, gx AS x,
       k / (n * h * sqrt(2 * pi())) AS density,
       k / (n * h * sqrt(2 * pi())) * n * (CASE WHEN lo_all = hi_all THEN 1.0 ELSE (hi_all - lo_all) /
           CASE WHEN least(greatest(2 * (q75 - q25) * pow(n_all, -1.0 / 3),
                                    (hi_all - lo_all) / (2 * sqrt(n_all))),
                           (hi_all - lo_all) / (log2(n_all) + 1)) = 0 THEN 1
                ELSE ceil((hi_all - lo_all) / least(greatest(2 * (q75 - q25) * pow(n_all, -1.0 / 3),
                                                            (hi_all - lo_all) / (2 * sqrt(n_all))),
                                                   (hi_all - lo_all) / (log2(n_all) + 1))) END END) AS count_density
FROM sums
