SELECT id, user_name, user_age FROM user_profiles
