SELECT c.case_id, c.title, c.current_status, c.date_opened, c.date_closed, c.description,
       coalesce((SELECT list(e.evidence_id ORDER BY e.evidence_id) FROM evidence e
                 WHERE e.case_id = c.case_id), []::BIGINT[]) AS evidence_ids,
       coalesce((SELECT list(a.investigator_id ORDER BY a.investigator_id) FROM assignments a
                 WHERE a.case_id = c.case_id), []::BIGINT[]) AS team_ids,
       coalesce((SELECT list(k.clue_id ORDER BY k.clue_id) FROM clues k
                 WHERE k.case_id = c.case_id), []::BIGINT[]) AS clue_ids,
       (SELECT count(*) FROM evidence e WHERE e.case_id = c.case_id) AS n_evidence,
       (SELECT count(*) FROM assignments a WHERE a.case_id = c.case_id) AS n_team,
       (SELECT count(*) FROM clues k WHERE k.case_id = c.case_id) AS n_clues
FROM cases c
