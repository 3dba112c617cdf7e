SELECT CAST(year(date_opened) AS INTEGER) AS year, count(*) AS n_cases, count(date_closed) AS n_closed,
       avg(date_diff('microsecond', date_opened, date_closed) / 86400e6) AS avg_days_to_close,
       max(date_diff('microsecond', date_opened, date_closed) / 86400e6) AS max_days_to_close
FROM cases GROUP BY 1
