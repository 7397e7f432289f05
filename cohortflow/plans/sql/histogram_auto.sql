-- uses: cohort_features
-- Stay-length histogram with the automatic bin count.
WITH v AS (SELECT CAST(los AS DOUBLE) AS x FROM cohort_features WHERE los IS NOT NULL),
s AS (
    SELECT count(*) AS n, min(x) AS lo0, max(x) AS hi0,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM v
),
e AS (
    SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
           CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi,
           CASE WHEN hi0 = lo0 THEN 1
                WHEN least(greatest(2 * (q75 - q25) * pow(n, -1.0 / 3), (hi0 - lo0) / (2 * sqrt(n))),
                           (hi0 - lo0) / (log2(n) + 1)) = 0 THEN 1
                ELSE CAST(ceil((hi0 - lo0) / least(greatest(2 * (q75 - q25) * pow(n, -1.0 / 3),
                                                         (hi0 - lo0) / (2 * sqrt(n))),
                                                (hi0 - lo0) / (log2(n) + 1))) AS BIGINT) END AS k
    FROM s WHERE n > 0
),
est AS (
    SELECT v.*, e.lo, e.hi, e.k,
           least(CAST(floor(((x - e.lo) / (e.hi - e.lo)) * e.k) AS BIGINT), e.k - 1) AS i
    FROM v, e
),
binned AS (
    SELECT *, CASE WHEN x < lo + i * ((hi - lo) / k) THEN i - 1
                   WHEN i < k - 1 AND x >= lo + (i + 1) * ((hi - lo) / k) THEN i + 1
                   ELSE i END AS bin
    FROM est
),
bins AS (
    SELECT i, lo + i * ((hi - lo) / k) AS bin_lo,
           CASE WHEN i = k - 1 THEN hi ELSE lo + (i + 1) * ((hi - lo) / k) END AS bin_hi
    FROM (SELECT unnest(range(k)) AS i, lo, hi, k FROM e)
)
SELECT CAST(bins.i AS INTEGER) AS bin_index, bins.bin_lo, bins.bin_hi,
       CAST(count(b.bin) AS BIGINT) AS n
FROM bins LEFT JOIN binned b ON b.bin = bins.i
GROUP BY ALL
