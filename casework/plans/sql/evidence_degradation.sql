WITH m AS (
  SELECT *, row_number() OVER w AS i, row_number() OVER (PARTITION BY evidence_id ORDER BY measurement_date DESC, state_id DESC) AS j,
    lag(quantity_remaining) OVER w AS before
  FROM physical_states WHERE measurement_date IS NOT NULL AND isfinite(quantity_remaining)
  WINDOW w AS (PARTITION BY evidence_id ORDER BY measurement_date, state_id)),
e AS (
  SELECT evidence_id, count(*) AS n_measurements, min(measurement_date) AS first_date, max(quantity_remaining) FILTER (i = 1) AS first_quantity,
    max(measurement_date) AS last_date, max(quantity_remaining) FILTER (j = 1) AS last_quantity,
    count(*) FILTER (quantity_remaining > before) AS n_rises
  FROM m GROUP BY evidence_id)
SELECT evidence_id, n_measurements, first_date, first_quantity, last_date, last_quantity,
  CASE WHEN last_date > first_date THEN (last_quantity - first_quantity) / (date_diff('microsecond', first_date, last_date) / 86400e6) END AS change_per_day,
  n_rises
FROM e
