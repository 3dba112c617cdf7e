WITH t AS (
  SELECT 'stored' AS source, transfer_id AS row_ref, transferred_from_id AS f, transferred_to_id AS t FROM custody_log
  UNION ALL
  SELECT DISTINCT 'feed', change_id, custody_values.transferred_from_id, custody_values.transferred_to_id
  FROM change_feed WHERE op = 'add' AND target = 'custody_log'),
k AS (
  SELECT person_id, CASE WHEN person_id IN (SELECT person_id FROM investigators) THEN 'investigator'
    WHEN lower(trim(full_name)) IN (SELECT lower(trim(full_name)) FROM users WHERE role = 'lab_tech' AND full_name IS NOT NULL) THEN 'lab_tech'
    ELSE 'other' END AS kind
  FROM persons),
r AS (
  SELECT t.source, t.row_ref, CASE WHEN t.f IS NOT NULL THEN coalesce(a.kind, 'other') END AS from_kind,
    CASE WHEN t.t IS NOT NULL THEN coalesce(b.kind, 'other') END AS to_kind
  FROM t LEFT JOIN k a ON a.person_id = t.f LEFT JOIN k b ON b.person_id = t.t)
SELECT *, coalesce(to_kind, 'other') <> 'other' AND coalesce(from_kind, '') <> 'other' AS allowed FROM r
