WITH inv AS (SELECT DISTINCT p.person_id, p.full_name FROM investigators i
             JOIN persons p ON p.person_id = i.person_id),
tech AS (SELECT DISTINCT p.person_id, p.full_name FROM persons p JOIN users u
           ON lower(trim(p.full_name, ' ')) = lower(trim(u.full_name, ' '))
         WHERE u.role = 'lab_tech' AND p.person_id NOT IN (SELECT person_id FROM inv))
SELECT person_id, CAST(person_id AS VARCHAR) || ' — ' || coalesce(full_name, '') AS label FROM inv
UNION ALL
SELECT person_id, CAST(person_id AS VARCHAR) || ' — ' || coalesce(full_name, '') || '  [Lab Tech]' FROM tech
