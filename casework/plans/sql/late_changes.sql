WITH d AS (SELECT DISTINCT change_id, changed_at FROM change_feed),
m AS (SELECT change_id, changed_at,
             max(changed_at) OVER (ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM d)
SELECT change_id, changed_at, prior_max, date_diff('microsecond', changed_at, prior_max) / 1e6 AS lag_seconds
FROM m WHERE changed_at < prior_max
