WITH d AS (SELECT DISTINCT change_id, row_id FROM change_feed WHERE op = 'delete' AND target = 'suspects'),
s AS (
  SELECT d.*, d.row_id IN (SELECT suspect_id FROM suspects) AS stored,
    CASE WHEN d.row_id IN (SELECT suspect_id FROM evidence_links) THEN 'blocked:evidence_links'
         WHEN d.row_id IN (SELECT s.suspect_id FROM suspects s WHERE s.person_id IN (
                SELECT transferred_to_id FROM custody_log
                UNION SELECT transferred_from_id FROM custody_log WHERE transferred_from_id IS NOT NULL))
           THEN 'blocked:custody_log'
         WHEN d.row_id IN (SELECT s.suspect_id FROM suspects s WHERE s.person_id IN
                (SELECT person_id FROM investigators)) THEN 'blocked:investigators' END AS block,
    row_number() OVER (PARTITION BY d.row_id ORDER BY d.change_id) AS rn
  FROM d)
SELECT change_id, row_id,
       CASE WHEN NOT coalesce(stored, false) THEN 'unknown' WHEN block IS NOT NULL THEN block
            WHEN rn > 1 THEN 'unknown' ELSE 'deleted' END AS outcome
FROM s
