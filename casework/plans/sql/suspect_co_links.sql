WITH cs AS (SELECT DISTINCT e.case_id, l.suspect_id FROM evidence_links l
            JOIN evidence e ON e.evidence_id = l.evidence_id)
SELECT a.suspect_id AS suspect_a, b.suspect_id AS suspect_b, count(*) AS n_shared_cases,
       min(a.case_id) AS first_case
FROM cs a JOIN cs b ON a.case_id = b.case_id AND a.suspect_id < b.suspect_id
GROUP BY 1, 2
