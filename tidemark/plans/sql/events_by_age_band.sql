, joined AS (
  SELECT a.id, CASE WHEN p.user_age BETWEEN 0 AND 120
                    THEN CAST(10 * floor(p.user_age / 10) AS INTEGER) END AS age_band
  FROM actions a LEFT JOIN user_profiles p ON a.id = p.id WHERE a.id IS NOT NULL)
SELECT age_band, count(*) AS events, count(DISTINCT id) AS users FROM joined GROUP BY age_band
