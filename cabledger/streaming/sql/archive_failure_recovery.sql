-- uses: message_lines
SELECT line, count(*) AS copies FROM message_lines GROUP BY line
