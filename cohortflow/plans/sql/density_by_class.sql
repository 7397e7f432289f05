-- uses: cohort_features
-- Age kernel density per class over its range widened by three bandwidths, weighted by class share.
WITH v AS (SELECT CAST(age AS DOUBLE) AS x, readmitted_next AS c
           FROM cohort_features WHERE age IS NOT NULL AND readmitted_next IS NOT NULL),
total AS (SELECT count(*) AS n_all, min(x) AS lo_all, max(x) AS hi_all,
                 quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM v),
s AS (
    SELECT c, count(*) AS n, min(x) AS lo, max(x) AS hi,
           stddev_samp(x) * pow(count(*), -1.0 / 5) AS h
    FROM v GROUP BY c HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
g AS (SELECT s.*, total.*, unnest(range(200)) AS j FROM s, total),
grid AS (SELECT *, (lo - 3 * h) + j * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS gx FROM g),
sums AS (
    SELECT grid.c, j, gx, n, h, lo, hi, n_all, lo_all, hi_all, q25, q75,
           sum(exp(-0.5 * pow((gx - v.x) / h, 2))) AS k
    FROM grid JOIN v ON v.c = grid.c
    GROUP BY grid.c, j, gx, n, h, lo, hi, n_all, lo_all, hi_all, q25, q75
)
SELECT CAST(c AS BIGINT) AS readmitted_next, CAST(j AS INTEGER) AS grid_index, gx AS x,
       k / (n * h * sqrt(2 * pi())) AS density,
       k / (n * h * sqrt(2 * pi())) * n / n_all AS weighted_density
FROM sums
