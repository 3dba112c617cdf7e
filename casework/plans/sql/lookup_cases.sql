SELECT * FROM cases
WHERE case_id IN (SELECT row_id FROM change_feed WHERE target = 'cases' AND row_id IS NOT NULL)
