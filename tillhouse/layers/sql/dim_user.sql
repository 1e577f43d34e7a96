SELECT rank() OVER (ORDER BY user_id) AS user_key, * FROM silver_users
