SELECT user_id, username, full_name, role, CASE WHEN is_active = 1 THEN 'Yes' ELSE 'No' END AS active
FROM users ORDER BY user_id
