WITH top AS (SELECT * FROM cases ORDER BY date_opened DESC, case_id LIMIT 10)
SELECT t.case_id, t.title, t.current_status, strftime(t.date_opened, '%Y-%m-%d') AS date_opened,
       (SELECT count(DISTINCT evidence_id) FROM evidence e WHERE e.case_id = t.case_id) AS n_evidence,
       (SELECT count(DISTINCT clue_id) FROM clues cl WHERE cl.case_id = t.case_id) AS n_clues
FROM top t ORDER BY t.date_opened DESC, t.case_id
