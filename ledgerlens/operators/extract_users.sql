-- Users rows typed by the user field spec.
WITH {{_user_rows}}
SELECT doc_id, exported_at, id, user_last_activity, user_signup_date, rating FROM typed_users
