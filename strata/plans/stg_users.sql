-- Silver users of run date 2026-08-11: raw rows with the lower-cased email and the signup date.
SELECT user_id, full_name, email, signup_date, lower(email) AS clean_email, CAST(signup_date AS DATE) AS signup_day
FROM user_snapshots
WHERE run_date = DATE '2026-08-11'
