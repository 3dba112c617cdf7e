SELECT p.person_id, p.full_name, u.user_id
FROM persons p JOIN users u
  ON lower(trim(p.full_name, ' ')) = lower(trim(u.full_name, ' '))
WHERE u.role = 'lab_tech'
ORDER BY p.full_name, p.person_id, u.user_id
