SELECT i.investigator_id, p.full_name, i.rank, i.department,
       (SELECT count(DISTINCT a.case_id) FROM assignments a WHERE a.investigator_id = i.investigator_id) AS n_cases,
       coalesce((SELECT string_agg(c.title, ' | ' ORDER BY c.title COLLATE "C")
                 FROM assignments a JOIN cases c ON c.case_id = a.case_id
                 WHERE a.investigator_id = i.investigator_id), '—') AS case_titles
FROM investigators i JOIN persons p ON p.person_id = i.person_id
ORDER BY i.investigator_id
