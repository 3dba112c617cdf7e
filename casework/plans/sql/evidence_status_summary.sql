SELECT status, count(*) AS n FROM evidence GROUP BY status ORDER BY n DESC, status NULLS LAST
