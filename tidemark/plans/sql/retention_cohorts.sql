, days AS (SELECT DISTINCT id, CAST("timestamp" AS DATE) AS day FROM actions WHERE id IS NOT NULL),
cohorts AS (SELECT id, min(day) AS cohort_day FROM days GROUP BY id),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY cohort_day),
grid AS (SELECT cohort_day, cohort_size, CAST(k AS INTEGER) AS k FROM sizes, range(0, 7) t(k)),
active AS (SELECT c.cohort_day, CAST(d.day - c.cohort_day AS INTEGER) AS k, count(*) AS n
           FROM days d JOIN cohorts c USING (id) GROUP BY ALL)
SELECT g.cohort_day, g.k, g.cohort_size, coalesce(a.n, 0) AS active
FROM grid g LEFT JOIN active a USING (cohort_day, k)
