WITH e AS (SELECT DISTINCT change_id, row_id, lab_values.status AS raw FROM change_feed
           WHERE target = 'lab_requests' AND op = 'edit' AND lab_values.status IS NOT NULL),
acc AS (SELECT e.change_id, e.row_id, e.raw AS status FROM e
        WHERE e.row_id IN (SELECT request_id FROM lab_requests)
          AND e.raw IN ('PENDING', 'IN_PROGRESS', 'COMPLETED', 'REJECTED')),
last AS (SELECT row_id, arg_max(status, change_id) AS status, count(*) AS n FROM acc GROUP BY row_id)
SELECT r.request_id, coalesce(l.status, r.status) AS status, coalesce(l.n, 0) AS n_accepted
FROM lab_requests r LEFT JOIN last l ON l.row_id = r.request_id
