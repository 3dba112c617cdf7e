WITH m AS (SELECT transfer_id, evidence_id, transfer_timestamp,
                  max(transfer_timestamp) OVER (ORDER BY transfer_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
           FROM custody_log)
SELECT transfer_id, evidence_id, transfer_timestamp, prior_max,
       date_diff('microsecond', transfer_timestamp, prior_max) / 3600e6 AS lag_hours
FROM m WHERE transfer_timestamp < prior_max
