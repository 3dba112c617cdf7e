SELECT case_id, title, current_status, strftime(date_opened, '%Y-%m-%d') AS date_opened,
       coalesce(strftime(date_closed, '%Y-%m-%d'), '—') AS date_closed
FROM cases
ORDER BY cases.date_opened DESC, case_id
