SELECT r.record_id, c.title, r.record_type, r.status, coalesce(r.prepared_by, '—') AS prepared_by,
  strftime(r.record_date, '%Y-%m-%d') AS record_date
FROM case_records r JOIN cases c USING (case_id) ORDER BY r.record_id DESC
