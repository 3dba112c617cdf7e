SELECT 'case' AS kind, case_id AS id, CAST(case_id AS VARCHAR) || ' — ' || coalesce(title, '') AS label FROM cases
UNION ALL
SELECT 'evidence', evidence_id, CAST(evidence_id AS VARCHAR) || ' — ' || coalesce(type, '') FROM evidence
UNION ALL
SELECT 'person', person_id, CAST(person_id AS VARCHAR) || ' — ' || coalesce(full_name, '') FROM persons
