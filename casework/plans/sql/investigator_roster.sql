SELECT i.investigator_id, p.full_name, p.cnic, coalesce(i.rank, '—') AS rank,
       coalesce(i.department, '—') AS department, coalesce(i.batch_no, '—') AS batch_no
FROM investigators i JOIN persons p ON p.person_id = i.person_id
ORDER BY i.investigator_id
