SELECT l.feed, l.file_name, l.header_ok,
       count(outcome) AS data_lines,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'bad_header') AS bad_header,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'null_key') AS null_key,
       count(*) FILTER (starts_with(outcome, 'bad_cast')) AS bad_cast
FROM split_lines l LEFT JOIN checked_lines USING (file_name, line_no)
GROUP BY ALL
