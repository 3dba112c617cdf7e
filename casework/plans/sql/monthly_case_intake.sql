SELECT strftime(date_opened, '%Y-%m') AS month, current_status, count(*) AS n_cases
FROM cases GROUP BY 1, 2
