WITH l AS (SELECT e.case_id, x.suspect_id, x.link_status FROM evidence_links x
           JOIN evidence e ON e.evidence_id = x.evidence_id),
per AS (SELECT case_id, suspect_id, bool_or(coalesce(link_status = 'ACTIVE', false)) AS act,
               bool_and(coalesce(link_status = 'EXONERATED', false)) AS exo
        FROM l GROUP BY 1, 2)
SELECT per.case_id, count(*) AS n_suspects, count(*) FILTER (WHERE act) AS n_active,
       count(*) FILTER (WHERE exo) AS n_exonerated,
       CASE max(CASE s.threat_level WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'HIGH' THEN 3
                                    WHEN 'CRITICAL' THEN 4 END)
         WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END AS max_threat
FROM per LEFT JOIN suspects s ON s.suspect_id = per.suspect_id
GROUP BY per.case_id
