SELECT feed, outcome, count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM checked_lines
GROUP BY ALL
