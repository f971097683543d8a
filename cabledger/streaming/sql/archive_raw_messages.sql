-- uses: message_lines
SELECT line FROM message_lines
