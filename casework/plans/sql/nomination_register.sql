SELECT n.nomination_id, c.title, p.full_name, coalesce(n.nominated_by, '—') AS nominated_by,
  coalesce(strftime(n.nomination_date, '%Y-%m-%d'), '—') AS nomination_date,
  coalesce(n.role_in_case, '—') AS role_in_case, n.dissemination_status
FROM nominations n JOIN cases c USING (case_id) JOIN persons p USING (person_id) ORDER BY n.nomination_id DESC
