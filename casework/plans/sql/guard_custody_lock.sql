WITH c AS (SELECT DISTINCT change_id, row_id, op, custody_values.is_locked AS lk FROM change_feed
           WHERE target = 'custody_log' AND op IN ('edit', 'delete')),
w AS (SELECT c.*, coalesce(bool_or(op = 'edit' AND coalesce(lk = 'Y', false)) OVER (
          PARTITION BY row_id ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        false) AS locked_before,
        coalesce(row_id IN (SELECT transfer_id FROM custody_log WHERE is_locked = 'Y'), false) AS stored_locked
      FROM c)
SELECT change_id, row_id, op, op = 'delete' OR NOT (stored_locked OR locked_before) AS accepted,
       CASE WHEN op = 'delete' OR NOT (stored_locked OR locked_before) THEN NULL ELSE -20003 END AS code
FROM w
