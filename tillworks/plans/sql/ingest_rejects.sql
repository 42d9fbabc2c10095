SELECT feed, file_name, line_text, outcome AS reject_reason
FROM checked_lines
WHERE outcome <> 'accepted'
