SELECT id, user_name, user_age FROM user_profiles
QUALIFY row_number() OVER (PARTITION BY id ORDER BY user_age DESC NULLS LAST, user_name DESC NULLS LAST) = 1
