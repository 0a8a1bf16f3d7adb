, per_id AS (
  SELECT id, sum(n) AS n_rows, count(*) AS variants
  FROM (SELECT id, user_name, user_age, count(*) AS n FROM user_profiles GROUP BY ALL)
  GROUP BY id)
SELECT (SELECT count(*) FROM user_profiles) AS "rows",
       (SELECT count(*) FROM per_id) AS distinct_ids,
       (SELECT count(*) FROM per_id WHERE n_rows > 1) AS repeated_ids,
       (SELECT count(*) FROM per_id WHERE variants > 1) AS conflicting_ids,
       count(*) FILTER (WHERE user_name IS NULL) AS null_names,
       count(*) FILTER (WHERE regexp_full_match(user_name, '\s*')) AS blank_names,
       count(*) FILTER (WHERE NOT regexp_full_match(user_name, '\s*')
                          AND regexp_matches(user_name, '^\s|\s$')) AS padded_names,
       count(*) FILTER (WHERE user_age IS NULL) AS null_ages,
       count(*) FILTER (WHERE user_age < 0 OR user_age > 120) AS bad_ages
FROM user_profiles
