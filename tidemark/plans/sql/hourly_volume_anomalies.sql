, hours AS (
  SELECT range AS hour, hour(range) AS hod
  FROM range(TIMESTAMP '2026-05-04 00:00:00', TIMESTAMP '2026-05-11 00:00:00', INTERVAL 1 HOUR)),
counts AS (
  SELECT h.hour, h.hod, count(a."offset") AS n
  FROM hours h LEFT JOIN actions a ON date_trunc('hour', a."timestamp") = h.hour
  GROUP BY h.hour, h.hod),
base AS (
  SELECT c.hour, c.n, avg(o.n) AS baseline_mean, stddev_samp(o.n) AS baseline_std
  FROM counts c JOIN counts o ON o.hod = c.hod AND o.hour <> c.hour
  GROUP BY c.hour, c.n)
SELECT hour, n AS "count", baseline_mean, baseline_std,
       CASE WHEN baseline_std <> 0 THEN (n - baseline_mean) / baseline_std END AS z,
       coalesce(abs(CASE WHEN baseline_std <> 0 THEN (n - baseline_mean) / baseline_std END) > 3,
                false) AS anomaly
FROM base
