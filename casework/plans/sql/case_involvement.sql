WITH likeness AS (
  SELECT person_id, lower(trim(regexp_replace(full_name, '[\s\p{Z}\x{1C}-\x{1F}\x{85}\x0B]+', ' ', 'g'))) AS name,
         regexp_replace(contact_number, '\P{Nd}', '', 'g') AS phone FROM persons),
same AS (SELECT person_id, min(person_id) OVER (PARTITION BY name, phone) AS kept_id FROM likeness WHERE phone <> '' AND name IS NOT NULL),
involved AS (
  SELECT case_id, person_id, 'investigator' AS role FROM assignments JOIN investigators USING (investigator_id)
  UNION ALL SELECT e.case_id, s.person_id, 'suspect' FROM evidence_links l JOIN suspects s USING (suspect_id) JOIN evidence e USING (evidence_id)
  UNION ALL SELECT e.case_id, c.transferred_from_id, 'handler' FROM custody_log c JOIN evidence e USING (evidence_id)
  UNION ALL SELECT e.case_id, c.transferred_to_id, 'handler' FROM custody_log c JOIN evidence e USING (evidence_id)
  UNION ALL SELECT case_id, person_id, 'nominee' FROM nominations)
SELECT i.case_id, coalesce(s.kept_id, i.person_id) AS person_id, list_sort(list(DISTINCT i.role)) AS roles
FROM involved i LEFT JOIN same s USING (person_id)
WHERE i.case_id IS NOT NULL AND i.person_id IS NOT NULL GROUP BY 1, 2
